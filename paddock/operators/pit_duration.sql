-- Pit exit of a lap minus the pit entry of the same car's previous lap.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         PitInTime, PitOutTime
  FROM laps
), p AS (
  SELECT *, lag(PitInTime) OVER (PARTITION BY series, season_year, race_round, session_type,
                                             DriverNumber ORDER BY LapNumber) AS prev_in
  FROM l
)
SELECT series, season_year, race_round, session_type, DriverNumber, LapNumber,
       prev_in AS time_in, PitOutTime AS time_out, PitOutTime - prev_in AS pit_duration_ms
FROM p
WHERE PitOutTime IS NOT NULL AND prev_in IS NOT NULL
