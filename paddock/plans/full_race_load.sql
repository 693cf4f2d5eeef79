-- Rows staged by a full load, per table, for today's run.
-- @include _payloads
-- @include _calendar
, rr AS (
  SELECT DISTINCT r.series, r.season_year, r.race_round, r.DriverNumber
  FROM session_results r JOIN event_schedule e
    ON e.series = r.series AND e.season_year = r.season_year AND e.RoundNumber = r.race_round
  WHERE r.session_type = 'R'
)
SELECT 'season' AS table_name, 'Full' AS load_type, current_date AS extract_date,
       (SELECT count(*) FROM calendar)::BIGINT AS row_count
UNION ALL
SELECT 'qualifying', 'Full', current_date,
       (SELECT count(*) FROM cur_entries WHERE endpoint = 'qualifying')::BIGINT
UNION ALL
SELECT 'results', 'Full', current_date, (SELECT count(*) FROM rr)::BIGINT
