-- Every race-session result row, repeats kept.
SELECT series, season_year, race_round, DriverNumber, Position, Points
FROM session_results WHERE session_type = 'R'
