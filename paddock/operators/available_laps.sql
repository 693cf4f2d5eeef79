-- Distinct laps of sessions with weather and of cars with samples in the session.
SELECT DISTINCT l.series, l.season_year, l.race_round, l.session_type, l.DriverNumber,
       l.LapNumber, l.LapTime AS lap_time
FROM laps l
WHERE EXISTS (SELECT 1 FROM weather w
              WHERE w.series = l.series AND w.season_year = l.season_year
                AND w.race_round = l.race_round AND w.session_type = l.session_type)
  AND EXISTS (SELECT 1 FROM samples s
              WHERE s.series = l.series AND s.season_year = l.season_year
                AND s.race_round = l.race_round AND s.session_type = l.session_type
                AND s.DriverNumber = l.DriverNumber)
