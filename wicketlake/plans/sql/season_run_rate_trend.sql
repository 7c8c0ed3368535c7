, tr AS (
  SELECT msn.season, d.inning, CAST(sum(d.total_runs) AS BIGINT) AS runs,
    CAST(count(*) FILTER (WHERE d.extras_type IS NULL OR d.extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal_balls
  FROM d JOIN msn ON msn.id = d.match_id WHERE d.inning IN (1, 2) GROUP BY 1, 2
)
SELECT *, (round_even((CAST(runs AS DOUBLE) / NULLIF(legal_balls / 6.0, 0)) * 100.0, 0) / 100.0 + 0.0) AS run_rate FROM tr
