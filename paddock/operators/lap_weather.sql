-- Each distinct lap with the earliest reading inside it, else the latest
-- reading before it, else none. Brute force over all readings of the session.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         LapStartTime, Time AS lap_end
  FROM laps
), w AS (
  SELECT DISTINCT series, season_year, race_round, session_type, Time, AirTemp, Humidity,
         Rainfall, TrackTemp
  FROM weather
), pairs AS (
  SELECT l.series, l.season_year, l.race_round, l.session_type, l.DriverNumber, l.LapNumber,
         w.Time AS wt,
         CASE WHEN w.Time >= l.LapStartTime AND w.Time < l.lap_end THEN 0
              WHEN w.Time < l.LapStartTime THEN 1 END AS kind
  FROM l JOIN w USING (series, season_year, race_round, session_type)
  WHERE l.LapStartTime IS NOT NULL AND l.lap_end IS NOT NULL
), pick AS (
  SELECT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         CASE WHEN min(wt) FILTER (WHERE kind = 0) IS NOT NULL
              THEN min(wt) FILTER (WHERE kind = 0)
              ELSE max(wt) FILTER (WHERE kind = 1) END AS weather_time
  FROM pairs GROUP BY ALL
)
SELECT l.series, l.season_year, l.race_round, l.session_type, l.DriverNumber, l.LapNumber,
       p.weather_time, w.AirTemp AS air_temp, w.Humidity AS humidity, w.Rainfall AS rainfall,
       w.TrackTemp AS track_temp
FROM l
LEFT JOIN pick p USING (series, season_year, race_round, session_type, DriverNumber, LapNumber)
LEFT JOIN w ON w.series = l.series AND w.season_year = l.season_year
           AND w.race_round = l.race_round AND w.session_type = l.session_type
           AND w.Time = p.weather_time
