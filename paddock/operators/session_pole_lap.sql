-- Fastest lap of each qualifying session; ties to the earlier start, then the
-- lower car number (as an integer where numeric, else as text).
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, DriverNumber, LapNumber, LapTime, LapStartTime
  FROM laps WHERE session_type = 'Q' AND LapTime IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY series, season_year, race_round
           ORDER BY LapTime, LapStartTime NULLS LAST,
                    TRY_CAST(DriverNumber AS INTEGER) NULLS LAST, DriverNumber, LapNumber) AS rn
  FROM l
)
SELECT series, season_year, race_round, DriverNumber AS car_no, LapNumber AS lap_no,
       LapTime AS pole_lap_ms
FROM ranked WHERE rn = 1
