-- Distinct championship rounds and the last round per series and season.
SELECT series, season_year,
       count(DISTINCT RoundNumber) FILTER (WHERE RoundNumber > 0) AS rounds,
       max(RoundNumber) FILTER (WHERE RoundNumber > 0) AS last_round
FROM event_schedule
GROUP BY series, season_year
