, dd AS (SELECT * FROM d WHERE NOT coalesce(is_super_over = 1, false)),
ws AS (
  SELECT bowler AS player,
    CAST(sum(total_runs - CASE WHEN extras_type IN ('byes', 'legbyes', 'penalty') THEN extra_runs ELSE 0 END) AS BIGINT) AS runs_conceded,
    CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal_balls,
    CAST(count(*) FILTER (WHERE is_wicket = 1 AND dismissal_kind NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')) AS BIGINT) AS wickets,
    CAST(count(DISTINCT match_id) AS BIGINT) AS matches
  FROM dd WHERE bowler IS NOT NULL GROUP BY bowler
)
SELECT *, (round_even(((CAST(runs_conceded AS DOUBLE) / NULLIF(legal_balls / 6.0, 0))) * 100.0, 0) / 100.0 + 0.0) AS economy_rate,
  (round_even(((CAST(runs_conceded AS DOUBLE) / NULLIF(wickets, 0))) * 100.0, 0) / 100.0 + 0.0) AS bowling_average
FROM ws
