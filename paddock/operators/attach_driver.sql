-- Distinct laps of cars listed in the same session's results, with the full name.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber, LapTime
  FROM laps
), d AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, FullName
  FROM session_results
)
SELECT l.series, l.season_year, l.race_round, l.session_type, l.DriverNumber, l.LapNumber,
       l.LapTime AS lap_time, d.FullName AS driver_name
FROM l JOIN d USING (series, season_year, race_round, session_type, DriverNumber)
