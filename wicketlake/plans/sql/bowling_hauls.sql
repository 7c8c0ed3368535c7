, sp AS (SELECT match_id, inning, bowler, sum(is_wicket) AS w FROM d WHERE inning IN (1, 2) AND bowler IS NOT NULL GROUP BY ALL)
SELECT bowler AS player,
  CAST(count(*) FILTER (WHERE w = 4) AS BIGINT) AS four_wicket_hauls,
  CAST(count(*) FILTER (WHERE w >= 5) AS BIGINT) AS five_wicket_hauls,
  CAST(max(w) AS BIGINT) AS best_wickets
FROM sp GROUP BY bowler
