-- One row per calendar race with the circuit id of its results payload.
-- @include _payloads
-- @include _calendar
SELECT c.series, c.season_year, c.race_round, c.race_name, c.race_date, c.race_time,
       r.circuit_ref
FROM calendar c
LEFT JOIN (SELECT DISTINCT series, season_year, race_round,
                  race->>'$.Circuit.circuitId' AS circuit_ref
           FROM cur_races WHERE endpoint = 'results') r
  USING (series, season_year, race_round)
