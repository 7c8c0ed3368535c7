, ts AS (
  SELECT team, CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won
  FROM tmr WHERE team IS NOT NULL GROUP BY team
),
who AS (SELECT team FROM ts ORDER BY played DESC, team LIMIT 1),
champ AS (
  SELECT season, max({'date': "date", 'id': id, 'winner': winner}).winner AS champion FROM cur
  WHERE "date" IS NOT NULL AND season <> 0 AND (winner = team1 OR winner = team2) GROUP BY season
)
SELECT ts.team, played, won, played - won AS lost,
  round_even(CAST(won AS DOUBLE) / NULLIF(played, 0) * 100 * 10.0, 0) / 10.0 + 0.0 AS win_pct,
  CAST((SELECT count(*) FROM champ WHERE champion = ts.team) AS BIGINT) AS titles
FROM ts JOIN who USING (team)
