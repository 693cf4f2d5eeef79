-- One row per qualifying entry of the current qualifying payloads.
-- @include _payloads
SELECT series, season_year, race->>'$.raceName' AS race_name,
       race->>'$.Circuit.circuitName' AS track_name, race_round,
       TRY_CAST(race->>'$.date' AS DATE) AS quali_date,
       replace(race->>'$.time', 'Z', '') AS quali_time,
       race->>'$.Circuit.Location.country' AS country,
       race->>'$.Circuit.Location.locality' AS city,
       TRY_CAST(e->>'$.position' AS INTEGER) AS quali_pos,
       e->>'$.Driver.permanentNumber' AS car_no, e->>'$.Driver.code' AS driver_id,
       e->>'$.Driver.givenName' AS forename, e->>'$.Driver.familyName' AS surname,
       e->>'$.Driver.nationality' AS driver_nationality,
       TRY_CAST(e->>'$.Driver.dateOfBirth' AS DATE) AS date_of_birth,
       e->>'$.Constructor.name' AS team_name, e->>'$.Constructor.nationality' AS team_nationality,
       CAST(split_part(e->>'$.Q1', ':', 1) AS BIGINT) * 60000
         + CAST(round(CAST(split_part(e->>'$.Q1', ':', 2) AS DECIMAL(6,3)) * 1000) AS BIGINT)
         AS best_q1_ms,
       CAST(split_part(e->>'$.Q2', ':', 1) AS BIGINT) * 60000
         + CAST(round(CAST(split_part(e->>'$.Q2', ':', 2) AS DECIMAL(6,3)) * 1000) AS BIGINT)
         AS best_q2_ms,
       CAST(split_part(e->>'$.Q3', ':', 1) AS BIGINT) * 60000
         + CAST(round(CAST(split_part(e->>'$.Q3', ':', 2) AS DECIMAL(6,3)) * 1000) AS BIGINT)
         AS best_q3_ms
FROM cur_entries WHERE endpoint = 'qualifying'
