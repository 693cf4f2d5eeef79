-- Qualifying telemetry records of all scheduled qualifying sessions.
, qt AS (
  SELECT series, season_year, race_round, race_name, 'lap' AS record_type,
         DriverNumber AS car_no, LapNumber AS lap_no, LapStartTime AS t_ms, Team AS team_name,
         Driver AS driver_identifier, LapTime AS lap_time, Sector1Time AS s1_time,
         Sector2Time AS s2_time, Sector3Time AS s3_time, Compound AS compound,
         TyreLife AS tyre_life, Stint AS race_stint, IsAccurate AS is_accurate,
         session_type, EventDate, NULL::DOUBLE AS humidity, NULL::BOOLEAN AS occur_of_rain_quali,
         NULL::DOUBLE AS track_temp, NULL::DOUBLE AS revs_per_min, NULL::DOUBLE AS car_speed,
         NULL::INTEGER AS gear_no, NULL::DOUBLE AS throttle_pressure
  FROM tl_kept WHERE session_type = 'Q'
  UNION ALL
  SELECT series, season_year, race_round, race_name, 'weather', DriverNumber, LapNumber, w_time,
         Team, Driver, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, session_type, EventDate, Humidity,
         Rainfall, TrackTemp, NULL, NULL, NULL, NULL
  FROM tl_lw WHERE session_type = 'Q'
  UNION ALL
  SELECT series, season_year, race_round, race_name, 'sample', DriverNumber, LapNumber,
         SessionTime, Team, Driver, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, session_type,
         EventDate, NULL, NULL, NULL, RPM, Speed, nGear, Throttle
  FROM tl_ls WHERE session_type = 'Q'
), qt_rows AS (
  SELECT qt.series, qt.season_year, qt.race_round, race_name, record_type, car_no, lap_no, t_ms,
         team_name, driver_identifier, lap_time, s1_time, s2_time, s3_time, compound, tyre_life,
         race_stint, is_accurate, p.pole_lap_ms, humidity, occur_of_rain_quali, track_temp,
         revs_per_min, car_speed, gear_no, throttle_pressure, EventDate
  FROM qt LEFT JOIN tl_pole p USING (series, season_year, race_round, session_type)
)
