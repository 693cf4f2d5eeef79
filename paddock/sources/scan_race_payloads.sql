-- Per distinct landed fetch: parse status, body keys and race and entry counts.
-- @include _payloads
, counts AS (
  SELECT fetch_id, sum(CASE WHEN endpoint = 'qualifying'
                            THEN coalesce(json_array_length(race, '$.QualifyingResults'), 0)
                            ELSE coalesce(json_array_length(race, '$.Results'), 0) END) AS n
  FROM p_races GROUP BY fetch_id
)
SELECT p.fetch_id, p.endpoint, p.http_status, p.parsed,
       CASE WHEN p.parsed THEN p.body->>'$.MRData.series' END AS body_series,
       CASE WHEN p.parsed THEN p.body->>'$.MRData.RaceTable.season' END AS season,
       CASE WHEN p.parsed THEN p.body->>'$.MRData.RaceTable.round' END AS round,
       CASE WHEN p.parsed AND json_type(p.body, '$.MRData.RaceTable.Races') = 'ARRAY'
            THEN CAST(json_array_length(p.body, '$.MRData.RaceTable.Races') AS INTEGER)
       END AS n_races,
       CASE WHEN p.parsed AND json_type(p.body, '$.MRData.RaceTable.Races') = 'ARRAY'
            THEN CAST(coalesce(c.n, 0) AS INTEGER) END AS n_entries
FROM parsed p LEFT JOIN counts c USING (fetch_id)
