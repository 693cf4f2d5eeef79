-- Row counts of the model tables.
-- @include _payloads
-- @include _calendar
-- @include _result_entries
-- @include _standings
SELECT 'normalize_circuits' AS table_name,
       (SELECT count(DISTINCT race->>'$.Circuit.circuitId') FROM cur_races)::BIGINT AS rows
UNION ALL SELECT 'normalize_races', (SELECT count(*) FROM calendar)
UNION ALL SELECT 'normalize_drivers', (SELECT count(DISTINCT e->>'$.Driver.driverId') FROM cur_entries)
UNION ALL SELECT 'normalize_teams',
       (SELECT count(DISTINCT e->>'$.Constructor.constructorId') FROM cur_entries)
UNION ALL SELECT 'link_driver_qualifying',
       (SELECT count(*) FROM (SELECT DISTINCT e->>'$.Driver.driverId', series, season_year,
                                     race_round FROM cur_entries WHERE endpoint = 'qualifying'))
UNION ALL SELECT 'link_race_team',
       (SELECT count(*) FROM (SELECT DISTINCT series, season_year, race_round, team_ref
                              FROM res_entries))
UNION ALL SELECT 'driver_standings', (SELECT count(*) FROM standings WHERE kind = 'driver')
UNION ALL SELECT 'constructor_standings', (SELECT count(*) FROM standings WHERE kind = 'team')
