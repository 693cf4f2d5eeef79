-- One row per race of the current results payloads.
-- @include _payloads
-- @include _calendar
SELECT * FROM calendar
