-- Scheduled championship events of seasons 2022 and 2023, testing dropped.
SELECT series, season_year, RoundNumber, EventName, EventDate, Country, Location, EventFormat
FROM event_schedule
WHERE season_year >= 2022 AND season_year < 2024 AND RoundNumber > 0
