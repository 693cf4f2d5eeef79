-- Position of every car at the end of each race lap, by session clock.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber, Time
  FROM laps WHERE session_type = 'R' AND Time IS NOT NULL
)
SELECT series, season_year, race_round, LapNumber, DriverNumber, Time AS lap_end_ms,
       CAST(rank() OVER (PARTITION BY series, season_year, race_round, session_type, LapNumber
                         ORDER BY Time) AS INTEGER) AS position
FROM l
