-- Bad distinct landed fetches with the first reason that applies.
-- @include _payloads
SELECT fetch_id, series, season, round, endpoint, fetched_at, reject_reason
FROM classified WHERE reject_reason IS NOT NULL
