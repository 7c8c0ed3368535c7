, inn AS (
  SELECT match_id, inning, CAST(sum(total_runs) AS BIGINT) AS runs, min(batting_team) AS team, min(bowling_team) AS opponent
  FROM d WHERE inning IN (1, 2) GROUP BY 1, 2
),
j AS (SELECT inn.*, cur.season, cur.result, cur.winner FROM inn JOIN cur ON cur.id = inn.match_id),
c AS (SELECT * FROM j WHERE inning = 2 AND result = 'wickets' AND winner = team ORDER BY runs DESC, match_id LIMIT 1),
df AS (SELECT * FROM j WHERE inning = 1 AND result = 'runs' AND winner = team ORDER BY runs ASC, match_id LIMIT 1)
SELECT c.runs AS chase_runs, c.team AS chase_team, c.opponent AS chase_opponent, c.season AS chase_season, c.match_id AS chase_match_id,
  df.runs AS defend_runs, df.team AS defend_team, df.opponent AS defend_opponent, df.season AS defend_season, df.match_id AS defend_match_id
FROM (SELECT 1 AS k) one LEFT JOIN c ON true LEFT JOIN df ON true
