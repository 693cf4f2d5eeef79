-- Distinct laps, weather rows and samples stacked, null-padded.
SELECT series, season_year, race_round, session_type, 'lap' AS record_type, DriverNumber,
       LapStartTime AS t_ms, LapNumber, LapTime, NULL::DOUBLE AS TrackTemp,
       NULL::DOUBLE AS Humidity, NULL::DOUBLE AS Speed, NULL::DOUBLE AS RPM
FROM (SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber,
             LapStartTime, LapTime FROM laps)
UNION ALL
SELECT series, season_year, race_round, session_type, 'weather', NULL::VARCHAR, Time,
       NULL::INTEGER, NULL::BIGINT, TrackTemp, Humidity, NULL::DOUBLE, NULL::DOUBLE
FROM (SELECT DISTINCT series, season_year, race_round, session_type, Time, TrackTemp, Humidity
      FROM weather)
UNION ALL
SELECT series, season_year, race_round, session_type, 'sample', DriverNumber, SessionTime,
       NULL::INTEGER, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, Speed, RPM
FROM (SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, SessionTime,
             Speed, RPM FROM samples)
