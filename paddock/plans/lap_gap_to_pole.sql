-- Every timed qualifying lap with its gap to the session's fastest lap.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, DriverNumber, LapNumber, LapTime
  FROM laps WHERE session_type = 'Q' AND LapTime IS NOT NULL
), p AS (
  SELECT series, season_year, race_round, min(LapTime) AS pole_lap_ms FROM l GROUP BY ALL
)
SELECT l.series, l.season_year, l.race_round, l.DriverNumber, l.LapNumber,
       l.LapTime AS lap_time, p.pole_lap_ms, l.LapTime - p.pole_lap_ms AS gap_ms,
       (l.LapTime - p.pole_lap_ms) * 100.0 / p.pole_lap_ms AS gap_pct
FROM l JOIN p USING (series, season_year, race_round)
