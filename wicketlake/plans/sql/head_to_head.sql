, teams AS (SELECT DISTINCT team FROM tm WHERE team IS NOT NULL),
met AS (SELECT team, opponent, count(*) AS played, count(*) FILTER (WHERE won) AS won FROM tm GROUP BY 1, 2),
g AS (
  SELECT a.team, b.team AS opponent, CAST(coalesce(met.played, 0) AS BIGINT) AS played, CAST(coalesce(met.won, 0) AS BIGINT) AS won
  FROM teams a CROSS JOIN teams b LEFT JOIN met ON met.team = a.team AND met.opponent = b.team
  WHERE a.team <> b.team
)
SELECT team, opponent, played, won, played - won AS lost,
  coalesce((round_even(((CAST(won AS DOUBLE) / NULLIF(played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0), 0.0) AS win_pct
FROM g
