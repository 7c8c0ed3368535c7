, ph AS (
  SELECT bowler AS player, CASE WHEN over <= 6 THEN 'powerplay' WHEN over <= 15 THEN 'middle' ELSE 'death' END AS phase,
    CAST(sum(total_runs) AS BIGINT) AS runs_conceded,
    CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal_balls
  FROM d WHERE bowler IS NOT NULL AND inning IN (1, 2) AND over BETWEEN 1 AND 20 GROUP BY 1, 2
)
SELECT *, (round_even((CAST(runs_conceded AS DOUBLE) / NULLIF(legal_balls / 6.0, 0)) * 100.0, 0) / 100.0 + 0.0) AS economy_rate FROM ph
