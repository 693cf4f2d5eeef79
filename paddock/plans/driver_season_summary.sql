-- One row per series, season and driver over the current result entries.
-- @include _payloads
, r AS (
  SELECT series, season_year, race_round, e->>'$.Driver.driverId' AS driver_ref,
         TRY_CAST(e->>'$.position' AS INTEGER) AS pos,
         TRY_CAST(e->>'$.points' AS DECIMAL(6,1)) AS points, e->>'$.status' AS status
  FROM cur_entries WHERE endpoint = 'results'
)
SELECT series, season_year, driver_ref, count(DISTINCT race_round) AS races,
       count(*) FILTER (WHERE pos = 1) AS wins, count(*) FILTER (WHERE pos <= 3) AS podiums,
       CAST(sum(points) AS DECIMAL(8,1)) AS points, min(pos) AS best_finish,
       count(*) FILTER (WHERE status = 'Finished' OR starts_with(status, '+')) AS finished
FROM r GROUP BY series, season_year, driver_ref
