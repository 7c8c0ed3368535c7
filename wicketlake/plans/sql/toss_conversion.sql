, c AS (SELECT CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE winner = toss_winner) AS BIGINT) AS toss_winner_won FROM m)
SELECT *, (round_even(((CAST(toss_winner_won AS DOUBLE) / NULLIF(matches, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS pct FROM c
