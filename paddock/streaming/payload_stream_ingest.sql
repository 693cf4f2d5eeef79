-- After the whole stream the results table equals every current result entry.
-- @include _payloads
-- @include _incremental_results
SELECT * FROM inc_results
