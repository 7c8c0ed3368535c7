, bs AS (
  SELECT batsman AS player,
    CAST(sum(batsman_runs) AS BIGINT) AS total_runs,
    CAST(count(*) AS BIGINT) AS balls_faced,
    CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
    CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes,
    CAST(count(DISTINCT match_id) AS BIGINT) AS matches
  FROM d WHERE batsman IS NOT NULL GROUP BY batsman
),
bstats AS (
  SELECT *, (round_even(((CAST(total_runs AS DOUBLE) / NULLIF(balls_faced, 0)) * 100) * 100.0, 0) / 100.0 + 0.0) AS strike_rate,
         (round_even(((CAST(total_runs AS DOUBLE) / NULLIF(matches, 0))) * 100.0, 0) / 100.0 + 0.0) AS average
  FROM bs
)
SELECT * FROM bstats
