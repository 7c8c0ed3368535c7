, pos AS (SELECT match_id, inning, "over", ball, sum(total_runs) AS r, sum(is_wicket) AS w FROM d WHERE inning IN (1, 2) GROUP BY ALL),
run AS (
  SELECT *, sum(r) OVER (PARTITION BY match_id, inning ORDER BY "over", ball ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs,
    sum(w) OVER (PARTITION BY match_id, inning ORDER BY "over", ball ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ws,
    sum(r) FILTER (WHERE inning = 1) OVER (PARTITION BY match_id) + 1 AS ft
  FROM pos
)
SELECT match_id, inning, "over", ball, CAST(rs AS BIGINT) AS runs_so_far, CAST(ws AS BIGINT) AS wickets_so_far,
  CAST(CASE WHEN inning = 2 THEN ft END AS BIGINT) AS target,
  coalesce(rs >= CASE WHEN inning = 2 THEN ft END, false) AS target_reached
FROM run
