, s AS (SELECT season, team1 AS team, winner FROM cur WHERE season <> 0 UNION ALL SELECT season, team2, winner FROM cur WHERE season <> 0 AND team2 IS DISTINCT FROM team1)
SELECT season, team, CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE winner = team) AS BIGINT) AS won,
  CAST(count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS no_result,
  CAST(2 * count(*) FILTER (WHERE winner = team) + count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS points
FROM s WHERE team IS NOT NULL GROUP BY season, team
