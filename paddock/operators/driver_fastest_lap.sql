-- Each distinct lap with the least non-null lap time of its car in the session.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber, LapTime
  FROM laps
)
SELECT series, season_year, race_round, session_type, DriverNumber, LapNumber,
       LapTime AS lap_time,
       min(LapTime) OVER (PARTITION BY series, season_year, race_round, session_type,
                                       DriverNumber) AS fastest_lap_ms
FROM l
