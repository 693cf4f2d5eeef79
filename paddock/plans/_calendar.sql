-- Races of the current results payloads.
, calendar AS (
  SELECT series, season_year, race->>'$.raceName' AS race_name,
         race->>'$.Circuit.circuitName' AS track_name, race_round,
         TRY_CAST(race->>'$.date' AS DATE) AS race_date,
         replace(race->>'$.time', 'Z', '') AS race_time,
         race->>'$.Circuit.Location.country' AS country,
         race->>'$.Circuit.Location.locality' AS city
  FROM cur_races WHERE endpoint = 'results'
)
