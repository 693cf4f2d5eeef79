-- Result entries of the current results payloads in the incremental layout.
, inc_results AS (
  SELECT series, race->>'$.raceName' AS race_id, race->>'$.Circuit.circuitName' AS track_name,
         TRY_CAST(race->>'$.date' AS DATE) AS quali_date, season_year, race_round,
         e->>'$.Driver.familyName' AS driver_name, e->>'$.Driver.permanentNumber' AS driver_no,
         e->>'$.Driver.code' AS driver_identifier, e->>'$.Constructor.constructorId' AS team_name,
         TRY_CAST(e->>'$.grid' AS INTEGER) AS start_pos,
         TRY_CAST(e->>'$.position' AS INTEGER) AS finishing_pos,
         CAST(split_part(e->>'$.FastestLap.Time.time', ':', 1) AS BIGINT) * 60000
           + CAST(round(CAST(split_part(e->>'$.FastestLap.Time.time', ':', 2) AS DECIMAL(6,3))
                        * 1000) AS BIGINT) AS fastest_lap_ms,
         TRY_CAST(e->>'$.points' AS DECIMAL(6,1)) AS points, e->>'$.status' AS race_status
  FROM cur_entries WHERE endpoint = 'results'
)
