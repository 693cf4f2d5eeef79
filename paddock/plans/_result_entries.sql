-- Result entries with ids, exact points and the win flag.
, res_entries AS (
  SELECT series, season_year, race_round, e->>'$.Driver.driverId' AS driver_ref,
         e->>'$.Constructor.constructorId' AS team_ref,
         TRY_CAST(e->>'$.points' AS DECIMAL(6,1)) AS points,
         TRY_CAST(e->>'$.position' AS INTEGER) = 1 AS win
  FROM cur_entries WHERE endpoint = 'results'
)
