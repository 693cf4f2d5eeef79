-- Scheduled rounds without a current payload, and current payloads of
-- unscheduled races.
-- @include _payloads
, ev AS (SELECT DISTINCT series, season_year, RoundNumber AS race_round
         FROM event_schedule WHERE RoundNumber > 0)
SELECT ev.series, ev.season_year, ev.race_round, ep.endpoint, 'no_payload' AS issue
FROM ev CROSS JOIN (VALUES ('qualifying'), ('results')) ep(endpoint)
WHERE NOT EXISTS (SELECT 1 FROM current_p c WHERE c.series = ev.series
                  AND c.season_year = ev.season_year AND c.race_round = ev.race_round
                  AND c.endpoint = ep.endpoint)
UNION ALL
SELECT c.series, c.season_year, c.race_round, c.endpoint, 'not_in_schedule'
FROM current_p c
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.series = c.series
                  AND ev.season_year = c.season_year AND ev.race_round = c.race_round)
