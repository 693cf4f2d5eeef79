-- Race telemetry records of all scheduled race sessions.
, rt AS (
  SELECT series, season_year, race_round, race_name, 'lap' AS record_type,
         DriverNumber AS car_no, LapNumber AS lap_no, LapStartTime AS t_ms, Team AS team_name,
         Driver AS driver_identifier, LapTime AS lap_time, PitOutTime AS time_out,
         PitInTime AS time_in, Sector1Time AS s1_time, Sector2Time AS s2_time,
         Sector3Time AS s3_time, IsPersonalBest AS is_personal_best, Compound AS compound,
         TyreLife AS tyre_life, Stint AS race_stint, IsAccurate AS is_accurate,
         f.fastest_lap_ms, p.pit_duration_ms, NULL::DOUBLE AS humidity,
         NULL::BOOLEAN AS occur_of_rain_race, NULL::DOUBLE AS track_temp,
         NULL::DOUBLE AS revs_per_min, NULL::DOUBLE AS car_speed, NULL::INTEGER AS gear_no,
         NULL::DOUBLE AS throttle_pressure, EventDate
  FROM tl_kept k
  LEFT JOIN tl_fast f USING (series, season_year, race_round, session_type, DriverNumber)
  LEFT JOIN tl_pit p USING (series, season_year, race_round, session_type, DriverNumber, LapNumber)
  WHERE session_type = 'R'
  UNION ALL
  SELECT series, season_year, race_round, race_name, 'weather', DriverNumber, LapNumber, w_time,
         Team, Driver, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         f.fastest_lap_ms, NULL, Humidity, Rainfall, TrackTemp, NULL, NULL, NULL, NULL, EventDate
  FROM tl_lw LEFT JOIN tl_fast f USING (series, season_year, race_round, session_type, DriverNumber)
  WHERE session_type = 'R'
  UNION ALL
  SELECT series, season_year, race_round, race_name, 'sample', DriverNumber, LapNumber,
         SessionTime, Team, Driver, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, f.fastest_lap_ms, NULL, NULL, NULL, NULL, RPM, Speed, nGear, Throttle, EventDate
  FROM tl_ls LEFT JOIN tl_fast f USING (series, season_year, race_round, session_type, DriverNumber)
  WHERE session_type = 'R'
)
