, p AS (
  SELECT match_id,
    count(*) FILTER (WHERE inning = 1) AS rows_1, count(*) FILTER (WHERE inning = 2) AS rows_2,
    CAST(coalesce(sum(total_runs) FILTER (WHERE inning = 1), 0) AS BIGINT) AS runs_1,
    CAST(coalesce(sum(total_runs) FILTER (WHERE inning = 2), 0) AS BIGINT) AS runs_2,
    CAST(coalesce(sum(is_wicket) FILTER (WHERE inning = 2), 0) AS BIGINT) AS wickets_2,
    min(batting_team) FILTER (WHERE inning = 1) AS bat_1, min(batting_team) FILTER (WHERE inning = 2) AS bat_2
  FROM d WHERE inning IN (1, 2) GROUP BY match_id
),
der AS (
  SELECT match_id, runs_1, runs_2, wickets_2,
    CASE WHEN runs_2 > runs_1 THEN 'wickets' WHEN runs_2 < runs_1 THEN 'runs' ELSE 'tie' END AS result,
    CAST(CASE WHEN runs_2 > runs_1 THEN 10 - wickets_2 WHEN runs_2 < runs_1 THEN runs_1 - runs_2 ELSE 0 END AS BIGINT) AS margin,
    CASE WHEN runs_2 > runs_1 THEN bat_2 WHEN runs_2 < runs_1 THEN bat_1 END AS winner
  FROM p WHERE rows_1 > 0 AND rows_2 > 0
)
SELECT * FROM der
