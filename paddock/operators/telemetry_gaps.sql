-- Sessions without weather, cars without samples, and cars without laps.
WITH l AS (
  SELECT series, season_year, race_round, session_type, DriverNumber,
         count(DISTINCT LapNumber) AS laps
  FROM laps GROUP BY ALL
), ws AS (
  SELECT DISTINCT series, season_year, race_round, session_type FROM weather
), sc AS (
  SELECT DISTINCT series, season_year, race_round, session_type, DriverNumber FROM samples
)
SELECT series, season_year, race_round, session_type, NULL::VARCHAR AS DriverNumber,
       'no_weather' AS reason, sum(laps)::BIGINT AS laps
FROM l WHERE NOT EXISTS (SELECT 1 FROM ws WHERE ws.series = l.series
        AND ws.season_year = l.season_year AND ws.race_round = l.race_round
        AND ws.session_type = l.session_type)
GROUP BY series, season_year, race_round, session_type
UNION ALL
SELECT series, season_year, race_round, session_type, DriverNumber, 'no_samples', laps
FROM l
WHERE EXISTS (SELECT 1 FROM ws WHERE ws.series = l.series AND ws.season_year = l.season_year
              AND ws.race_round = l.race_round AND ws.session_type = l.session_type)
  AND NOT EXISTS (SELECT 1 FROM sc WHERE sc.series = l.series
              AND sc.season_year = l.season_year AND sc.race_round = l.race_round
              AND sc.session_type = l.session_type AND sc.DriverNumber = l.DriverNumber)
UNION ALL
SELECT series, season_year, race_round, session_type, DriverNumber, 'no_laps', 0
FROM sc
WHERE NOT EXISTS (SELECT 1 FROM l WHERE sc.series = l.series
              AND sc.season_year = l.season_year AND sc.race_round = l.race_round
              AND sc.session_type = l.session_type AND sc.DriverNumber = l.DriverNumber)
