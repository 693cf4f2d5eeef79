-- Per session, car and stint of distinct laps: compound of the first lap that
-- has one, lap count,
-- lap range, best and mean timed lap, and the last tyre age.
WITH l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         Stint, Compound, LapTime, TyreLife
  FROM laps
)
SELECT series, season_year, race_round, session_type, DriverNumber, Stint AS stint,
       arg_min(Compound, LapNumber) AS compound, count(*) AS laps,
       min(LapNumber) AS first_lap, max(LapNumber) AS last_lap, min(LapTime) AS best_lap_ms,
       avg(LapTime) AS mean_lap_ms, max(TyreLife) AS tyre_life_end
FROM l
GROUP BY series, season_year, race_round, session_type, DriverNumber, Stint
