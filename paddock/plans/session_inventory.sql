-- Every session in any session table, with distinct row counts per table.
WITH k AS (
  SELECT series, season_year, race_round, session_type FROM session_results
  UNION SELECT series, season_year, race_round, session_type FROM laps
  UNION SELECT series, season_year, race_round, session_type FROM weather
  UNION SELECT series, season_year, race_round, session_type FROM samples
), r AS (SELECT series, season_year, race_round, session_type, count(*) AS n
         FROM (SELECT DISTINCT * FROM session_results) GROUP BY ALL),
   l AS (SELECT series, season_year, race_round, session_type, count(*) AS n
         FROM (SELECT DISTINCT * FROM laps) GROUP BY ALL),
   w AS (SELECT series, season_year, race_round, session_type, count(*) AS n
         FROM (SELECT DISTINCT * FROM weather) GROUP BY ALL),
   s AS (SELECT series, season_year, race_round, session_type, count(*) AS n
         FROM (SELECT DISTINCT * FROM samples) GROUP BY ALL)
SELECT k.series, k.season_year, k.race_round, k.session_type, e.EventName AS event_name,
       coalesce(r.n, 0)::BIGINT AS results_rows, coalesce(l.n, 0)::BIGINT AS lap_rows,
       coalesce(w.n, 0)::BIGINT AS weather_rows, coalesce(s.n, 0)::BIGINT AS sample_rows
FROM k
LEFT JOIN r USING (series, season_year, race_round, session_type)
LEFT JOIN l USING (series, season_year, race_round, session_type)
LEFT JOIN w USING (series, season_year, race_round, session_type)
LEFT JOIN s USING (series, season_year, race_round, session_type)
LEFT JOIN event_schedule e ON e.series = k.series AND e.season_year = k.season_year
                           AND e.RoundNumber = k.race_round
