SELECT match_id, inning, min(batting_team) AS batting_team, CAST(sum(total_runs) AS BIGINT) AS runs,
  CAST(sum(is_wicket) AS BIGINT) AS wickets,
  CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal_balls,
  max(ingested_at) AS last_ball_at
FROM d GROUP BY match_id, inning
