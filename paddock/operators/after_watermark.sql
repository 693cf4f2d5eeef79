-- Scheduled events dated strictly after 2021-07-01.
SELECT series, season_year, RoundNumber, EventName, EventDate
FROM event_schedule
WHERE EventDate > DATE '2021-07-01'
