, p AS (
  SELECT match_id,
    min(batting_team) FILTER (WHERE inning = 1) AS bat_1,
    sum(total_runs) FILTER (WHERE inning = 1) AS runs_1, sum(is_wicket) FILTER (WHERE inning = 1) AS wickets_1,
    count(*) FILTER (WHERE inning = 1 AND (extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs'))) AS legal_balls_1,
    min(batting_team) FILTER (WHERE inning = 2) AS bat_2,
    sum(total_runs) FILTER (WHERE inning = 2) AS runs_2, sum(is_wicket) FILTER (WHERE inning = 2) AS wickets_2,
    count(*) FILTER (WHERE inning = 2 AND (extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs'))) AS legal_balls_2
  FROM d WHERE inning IN (1, 2) GROUP BY match_id
)
SELECT id, season, "date", venue, team1, team2, winner, result,
  bat_1, CAST(coalesce(runs_1, 0) AS BIGINT) AS runs_1, CAST(coalesce(wickets_1, 0) AS BIGINT) AS wickets_1,
  CAST(coalesce(legal_balls_1, 0) AS BIGINT) AS legal_balls_1,
  bat_2, CAST(coalesce(runs_2, 0) AS BIGINT) AS runs_2, CAST(coalesce(wickets_2, 0) AS BIGINT) AS wickets_2,
  CAST(coalesce(legal_balls_2, 0) AS BIGINT) AS legal_balls_2
FROM cur LEFT JOIN p ON p.match_id = cur.id
