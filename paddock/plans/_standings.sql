-- Standings as of each calendar race, for drivers and for teams. Brute force:
-- every competitor of a season against every race from its first one, with
-- totals summed over the races up to it.
, races AS (SELECT DISTINCT series, season_year, race_round, race_date FROM calendar)
, drv AS (
  SELECT series, season_year, race_round, driver_ref AS who, sum(points) AS pts,
         max(CAST(coalesce(win, false) AS INTEGER)) AS won
  FROM res_entries GROUP BY ALL
), tm AS (
  SELECT series, season_year, race_round, team_ref AS who, sum(points) AS pts,
         max(CAST(coalesce(win, false) AS INTEGER)) AS won
  FROM res_entries GROUP BY ALL
), totals AS (
  SELECT 'driver' AS kind, r.series, r.season_year, r.race_round, r.race_date, d.who,
         sum(d.pts) AS points, sum(d.won) AS wins
  FROM races r JOIN drv d ON d.series = r.series AND d.season_year = r.season_year
                         AND d.race_round <= r.race_round
                         AND d.race_round IN (SELECT race_round FROM races x
                                              WHERE x.series = r.series
                                                AND x.season_year = r.season_year)
  GROUP BY ALL
  UNION ALL
  SELECT 'team', r.series, r.season_year, r.race_round, r.race_date, t.who,
         sum(t.pts), sum(t.won)
  FROM races r JOIN tm t ON t.series = r.series AND t.season_year = r.season_year
                        AND t.race_round <= r.race_round
                        AND t.race_round IN (SELECT race_round FROM races x
                                             WHERE x.series = r.series
                                               AND x.season_year = r.season_year)
  GROUP BY ALL
), standings AS (
  SELECT kind, series, season_year, race_round, race_date, who,
         CAST(coalesce(points, 0) AS DECIMAL(8,1)) AS points, CAST(wins AS INTEGER) AS wins,
         CAST(rank() OVER (PARTITION BY kind, series, season_year, race_round
                           ORDER BY coalesce(points, 0) DESC, wins DESC) AS INTEGER) AS position
  FROM totals
)
