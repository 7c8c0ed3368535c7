, c AS (SELECT toss_decision, count(*) AS n FROM m WHERE toss_decision IS NOT NULL GROUP BY 1)
SELECT toss_decision, CAST(n AS BIGINT) AS matches, (round_even(((CAST(n AS DOUBLE) / NULLIF((SELECT sum(n) FROM c), 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS share FROM c
