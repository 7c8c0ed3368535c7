, inn AS (
  SELECT match_id, inning, batsman, CAST(sum(batsman_runs) AS BIGINT) AS score, min(batting_team) AS team
  FROM d WHERE inning IN (1, 2) AND batsman IS NOT NULL GROUP BY ALL
),
j AS (SELECT inn.*, msn.match_date FROM inn LEFT JOIN msn ON msn.id = inn.match_id)
SELECT batsman AS player, CAST(count(*) AS BIGINT) AS innings,
  CAST(count(*) FILTER (WHERE score BETWEEN 50 AND 99) AS BIGINT) AS fifties,
  CAST(count(*) FILTER (WHERE score >= 100) AS BIGINT) AS hundreds,
  max(score) AS best,
  arg_max(team, (match_date IS NOT NULL, coalesce(match_date, DATE '0001-01-01'), match_id, inning)) AS team
FROM j GROUP BY batsman
