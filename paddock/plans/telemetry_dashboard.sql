-- Each distinct lap with its tyre, weather and a summary of the readings it covers.
WITH weathered AS (
-- @include lap_weather
), lap AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         LapStartTime, Time, LapTime, Compound
  FROM laps
), reading AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, SessionTime, Speed,
         Throttle, nGear, Brake
  FROM samples
), covered AS (
  SELECT l.series, l.season_year, l.race_round, l.session_type, l.DriverNumber, l.LapNumber,
         r.SessionTime, r.Speed, r.Throttle, r.nGear, r.Brake
  FROM lap l JOIN reading r USING (series, season_year, race_round, session_type, DriverNumber)
  WHERE r.SessionTime >= l.LapStartTime AND r.SessionTime < l.Time
), summary AS (
  SELECT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         count(*) AS samples, max(Speed) AS top_speed, avg(Speed) AS mean_speed,
         avg(CAST(Throttle >= 100 AS INTEGER)) AS full_throttle_share,
         avg(CAST(Brake AS INTEGER)) AS brake_share
  FROM covered GROUP BY ALL
), gears AS (
  SELECT *, lag(nGear) OVER (PARTITION BY series, season_year, race_round, session_type,
                             DriverNumber, LapNumber ORDER BY SessionTime) AS gear_before
  FROM covered WHERE nGear IS NOT NULL
), changes AS (
  SELECT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         count(*) FILTER (WHERE nGear <> gear_before) AS gear_changes
  FROM gears GROUP BY ALL
)
SELECT l.series, l.season_year, l.race_round, l.session_type, l.DriverNumber, l.LapNumber,
       l.LapTime AS lap_time, l.Compound AS compound, w.track_temp, w.rainfall,
       coalesce(s.samples, 0) AS samples, s.top_speed, s.mean_speed, s.full_throttle_share,
       s.brake_share, coalesce(c.gear_changes, 0) AS gear_changes
FROM lap l
LEFT JOIN weathered w USING (series, season_year, race_round, session_type, DriverNumber, LapNumber)
LEFT JOIN summary s USING (series, season_year, race_round, session_type, DriverNumber, LapNumber)
LEFT JOIN changes c USING (series, season_year, race_round, session_type, DriverNumber, LapNumber)
