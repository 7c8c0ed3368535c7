, ts AS (
  SELECT team, season, count(*) AS played, count(*) FILTER (WHERE won) AS won FROM tm WHERE team IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT team, min(season) AS lo, max(season) AS hi FROM ts WHERE season <> 0 GROUP BY team),
every AS (SELECT team, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS season FROM span)
SELECT every.team, every.season, CAST(coalesce(ts.played, 0) AS BIGINT) AS played, CAST(coalesce(ts.won, 0) AS BIGINT) AS won
FROM every LEFT JOIN ts ON ts.team = every.team AND ts.season = every.season
UNION ALL
SELECT team, season, CAST(played AS BIGINT), CAST(won AS BIGINT) FROM ts WHERE season = 0
