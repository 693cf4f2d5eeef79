-- Landed payloads: distinct fetches, validation, good payloads, the current
-- version per race and endpoint, and the races they hold.
WITH landed AS (
  SELECT DISTINCT * FROM race_payloads
), checked AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS js FROM landed
), parsed AS (
  SELECT * EXCLUDE (body), js AS body,
         coalesce(json_type(js) = 'OBJECT', false) AS parsed
  FROM checked
), p_races AS (
  SELECT fetch_id, endpoint,
         unnest(CAST(json_extract(body, '$.MRData.RaceTable.Races') AS JSON[])) AS race
  FROM parsed
  WHERE parsed AND json_type(body, '$.MRData.RaceTable.Races') = 'ARRAY'
), p_entries AS (
  SELECT fetch_id, endpoint,
         unnest(CAST(json_extract(race, '$.QualifyingResults') AS JSON[])) AS e
  FROM p_races WHERE endpoint = 'qualifying'
  UNION ALL
  SELECT fetch_id, endpoint, unnest(CAST(json_extract(race, '$.Results') AS JSON[])) AS e
  FROM p_races WHERE endpoint = 'results'
), missing AS (
  SELECT fetch_id FROM p_races
  WHERE race->>'$.raceName' IS NULL OR race->>'$.date' IS NULL OR race->>'$.time' IS NULL
     OR race->>'$.Circuit.circuitName' IS NULL OR race->>'$.Circuit.Location.locality' IS NULL
     OR race->>'$.Circuit.Location.country' IS NULL
  UNION
  SELECT fetch_id FROM p_entries
  WHERE e->>'$.number' IS NULL OR e->>'$.position' IS NULL OR e->>'$.Driver.driverId' IS NULL
     OR e->>'$.Driver.permanentNumber' IS NULL OR e->>'$.Driver.code' IS NULL
     OR e->>'$.Driver.givenName' IS NULL OR e->>'$.Driver.familyName' IS NULL
     OR e->>'$.Constructor.constructorId' IS NULL OR e->>'$.Constructor.name' IS NULL
     OR (endpoint = 'results' AND (e->>'$.grid' IS NULL OR e->>'$.points' IS NULL
                                   OR e->>'$.status' IS NULL))
), classified AS (
  SELECT *,
    CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_status'
         WHEN NOT parsed THEN 'malformed_json'
         WHEN coalesce(json_type(body, '$.MRData'), 'NULL') <> 'OBJECT'
              OR len(json_keys(body, '$.MRData')) = 0 THEN 'empty_mrdata'
         WHEN coalesce(json_type(body, '$.MRData.RaceTable.Races'), 'NULL') <> 'ARRAY'
              OR json_array_length(body, '$.MRData.RaceTable.Races') = 0 THEN 'empty_races'
         WHEN body->>'$.MRData.RaceTable.season' IS NULL
              OR body->>'$.MRData.RaceTable.round' IS NULL
              OR fetch_id IN (SELECT fetch_id FROM missing) THEN 'missing_key'
    END AS reject_reason
  FROM parsed
), good AS (
  SELECT series, TRY_CAST(body->>'$.MRData.RaceTable.season' AS INTEGER) AS season_year,
         TRY_CAST(body->>'$.MRData.RaceTable.round' AS INTEGER) AS race_round,
         endpoint, fetch_id, fetched_at, body
  FROM classified WHERE reject_reason IS NULL
), current_p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season_year, race_round, endpoint
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM good) WHERE rn = 1
), good_races AS (
  SELECT g.series, g.season_year, g.race_round, g.endpoint, g.fetch_id, g.fetched_at,
         unnest(CAST(json_extract(g.body, '$.MRData.RaceTable.Races') AS JSON[])) AS race
  FROM good g
), cur_races AS (
  SELECT c.series, c.season_year, c.race_round, c.endpoint, c.fetch_id, c.fetched_at,
         unnest(CAST(json_extract(c.body, '$.MRData.RaceTable.Races') AS JSON[])) AS race
  FROM current_p c
), cur_entries AS (
  SELECT r.*, unnest(CAST(json_extract(race, '$.QualifyingResults') AS JSON[])) AS e,
         unnest(range(1, CAST(coalesce(json_array_length(race, '$.QualifyingResults'), 0) AS BIGINT) + 1))
           AS entry_index
  FROM cur_races r WHERE endpoint = 'qualifying'
  UNION ALL
  SELECT r.*, unnest(CAST(json_extract(race, '$.Results') AS JSON[])) AS e,
         unnest(range(1, CAST(coalesce(json_array_length(race, '$.Results'), 0) AS BIGINT) + 1)) AS entry_index
  FROM cur_races r WHERE endpoint = 'results'
)
