-- Telemetry building blocks over distinct session-table rows, brute force:
-- kept laps (scheduled session with weather, car with samples), the weather
-- reading of each kept lap, the samples inside each kept lap, and per-lap
-- pole, fastest-lap and pit values.
WITH tl_ev AS (
  SELECT series, season_year, RoundNumber AS race_round, EventName AS race_name, EventDate
  FROM event_schedule
), tl_l AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         Driver, Team, LapStartTime, Time, LapTime, Sector1Time, Sector2Time, Sector3Time,
         PitInTime, PitOutTime, Compound, TyreLife, Stint, FreshTyre, IsPersonalBest, IsAccurate
  FROM laps
), tl_w AS (
  SELECT DISTINCT series, season_year, race_round, session_type, Time, Humidity, Rainfall,
         TrackTemp
  FROM weather
), tl_s AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber, SessionTime,
         RPM, Speed, nGear, Throttle
  FROM samples
), tl_kept AS (
  SELECT l.*, ev.race_name, ev.EventDate
  FROM tl_l l JOIN tl_ev ev USING (series, season_year, race_round)
  WHERE EXISTS (SELECT 1 FROM tl_w w WHERE w.series = l.series AND w.season_year = l.season_year
                AND w.race_round = l.race_round AND w.session_type = l.session_type)
    AND EXISTS (SELECT 1 FROM tl_s s WHERE s.series = l.series AND s.season_year = l.season_year
                AND s.race_round = l.race_round AND s.session_type = l.session_type
                AND s.DriverNumber = l.DriverNumber)
), tl_pick AS (
  SELECT k.series, k.season_year, k.race_round, k.session_type, k.DriverNumber, k.LapNumber,
         coalesce(min(w.Time) FILTER (WHERE w.Time >= k.LapStartTime AND w.Time < k.Time),
                  max(w.Time) FILTER (WHERE w.Time < k.LapStartTime)) AS wt
  FROM tl_kept k JOIN tl_w w USING (series, season_year, race_round, session_type)
  WHERE k.LapStartTime IS NOT NULL AND k.Time IS NOT NULL
  GROUP BY ALL
), tl_lw AS (
  SELECT k.*, w.Time AS w_time, w.Humidity, w.Rainfall, w.TrackTemp
  FROM tl_kept k
  JOIN tl_pick p USING (series, season_year, race_round, session_type, DriverNumber, LapNumber)
  JOIN tl_w w ON w.series = k.series AND w.season_year = k.season_year
             AND w.race_round = k.race_round AND w.session_type = k.session_type
             AND w.Time = p.wt
), tl_ls AS (
  SELECT k.*, s.SessionTime, s.RPM, s.Speed, s.nGear, s.Throttle
  FROM tl_kept k JOIN tl_s s USING (series, season_year, race_round, session_type, DriverNumber)
  WHERE s.SessionTime >= k.LapStartTime AND s.SessionTime < k.Time
), tl_pole AS (
  SELECT l.series, l.season_year, l.race_round, l.session_type, min(l.LapTime) AS pole_lap_ms
  FROM tl_l l JOIN tl_ev USING (series, season_year, race_round) GROUP BY ALL
), tl_fast AS (
  SELECT series, season_year, race_round, session_type, DriverNumber,
         min(LapTime) AS fastest_lap_ms
  FROM tl_l GROUP BY ALL
), tl_pit AS (
  SELECT series, season_year, race_round, session_type, DriverNumber, LapNumber,
         PitOutTime - lag(PitInTime) OVER (
           PARTITION BY series, season_year, race_round, session_type, DriverNumber
           ORDER BY LapNumber) AS pit_duration_ms
  FROM tl_l
)
