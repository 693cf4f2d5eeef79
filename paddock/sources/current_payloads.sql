-- The payload version in force per race and endpoint.
-- @include _payloads
SELECT series, season_year, race_round, endpoint, fetch_id, fetched_at FROM current_p
