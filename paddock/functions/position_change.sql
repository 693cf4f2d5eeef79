-- Places gained of each distinct race result, as text.
WITH r AS (
  SELECT DISTINCT series, season_year, race_round, DriverNumber, GridPosition, Position
  FROM session_results WHERE session_type = 'R'
)
SELECT series, season_year, race_round, DriverNumber,
       CASE WHEN Position IS NULL THEN NULL
            WHEN TRY_CAST(Position AS DOUBLE) IS NULL THEN 'R'
            WHEN GridPosition IS NULL THEN NULL
            ELSE CAST(GridPosition - CAST(trunc(TRY_CAST(Position AS DOUBLE)) AS INTEGER)
                      AS VARCHAR) END AS pos_change
FROM r
