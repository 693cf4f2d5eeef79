-- The published table equals the drivers' championship.
-- @include _payloads
-- @include _calendar
-- @include _result_entries
-- @include _standings
SELECT series, season_year, race_round, race_date, who AS driver_ref, points, wins, position
FROM standings WHERE kind = 'driver'
