-- Distinct race-session results that match a scheduled event.
WITH r AS (
  SELECT DISTINCT series, season_year, race_round, DriverNumber, TeamName, FirstName, LastName,
         Position, GridPosition, Time, Status, Points
  FROM session_results WHERE session_type = 'R'
)
SELECT r.series, r.season_year, r.race_round, e.EventName AS race_name,
       r.DriverNumber AS car_number, r.TeamName AS team_name, r.FirstName AS forename,
       r.LastName AS surname,
       CAST(trunc(TRY_CAST(r.Position AS DOUBLE)) AS INTEGER) AS finish_pos,
       r.GridPosition AS start_pos, r.Time AS race_time_ms, r.Status AS driver_status_update,
       r.Points AS race_points,
       r.GridPosition - CAST(trunc(TRY_CAST(r.Position AS DOUBLE)) AS INTEGER) AS pos_change
FROM r JOIN event_schedule e
  ON e.series = r.series AND e.season_year = r.season_year AND e.RoundNumber = r.race_round
