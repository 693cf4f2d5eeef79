-- Laps in the telemetry layout, every landed row kept.
SELECT series, season_year, race_round, session_type,
       DriverNumber AS car_no, LapTime AS lap_time, LapNumber AS lap_no,
       PitOutTime AS time_out, PitInTime AS time_in,
       Sector1Time AS s1_time, Sector2Time AS s2_time, Sector3Time AS s3_time,
       IsPersonalBest AS is_personal_best, Compound AS compound, TyreLife AS tyre_life,
       Stint AS race_stint, Team AS team_name, Driver AS driver_identifier,
       IsAccurate AS is_accurate
FROM laps
