-- Distinct session results joined to their scheduled event.
SELECT DISTINCT r.series, r.season_year, r.race_round, r.session_type, r.DriverNumber,
       e.EventName AS race_name, e.EventDate AS race_date
FROM session_results r
JOIN event_schedule e
  ON e.series = r.series AND e.season_year = r.season_year AND e.RoundNumber = r.race_round
