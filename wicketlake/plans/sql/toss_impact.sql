, s AS (
  SELECT team1 AS team, team2 AS opponent, toss_winner, winner FROM cur
  UNION ALL SELECT team2, team1, toss_winner, winner FROM cur WHERE team2 IS DISTINCT FROM team1
),
c AS (
  SELECT team, CAST(count(*) AS BIGINT) AS played,
    CAST(count(*) FILTER (WHERE toss_winner = team AND winner = team) AS BIGINT) AS toss_and_match,
    CAST(count(*) FILTER (WHERE toss_winner = team AND winner = opponent) AS BIGINT) AS toss_only,
    CAST(count(*) FILTER (WHERE toss_winner = opponent AND winner = team) AS BIGINT) AS match_only
  FROM s WHERE team IS NOT NULL GROUP BY team
)
SELECT *, (round_even(((CAST(toss_and_match AS DOUBLE) / NULLIF(played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS toss_and_match_pct,
  (round_even(((CAST(toss_only AS DOUBLE) / NULLIF(played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS toss_only_pct,
  (round_even(((CAST(match_only AS DOUBLE) / NULLIF(played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS match_only_pct
FROM c
