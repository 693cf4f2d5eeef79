-- Every pair of a distinct lap and a distinct sample of the same car inside it.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         LapStartTime, Time
  FROM laps
), s AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, SessionTime,
         RPM, Speed, nGear, Throttle
  FROM samples
)
SELECT l.series, l.season_year, l.race_round, l.session_type, l.DriverNumber, l.LapNumber,
       s.SessionTime, s.RPM, s.Speed, s.nGear, s.Throttle
FROM l JOIN s USING (series, season_year, race_round, session_type, DriverNumber)
WHERE s.SessionTime >= l.LapStartTime AND s.SessionTime < l.Time
