-- Each distinct race time text of good payloads, without 'Z'.
-- @include _payloads
SELECT DISTINCT race->>'$.time' AS raw_time, replace(race->>'$.time', 'Z', '') AS stripped
FROM good_races
