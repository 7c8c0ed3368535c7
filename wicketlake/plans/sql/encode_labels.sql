, tr AS (
  SELECT id, "date", team1, team2, venue, toss_winner, toss_decision, winner, CAST(CASE WHEN winner = team1 THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM m WHERE winner IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL AND venue IS NOT NULL AND (winner = team1 OR winner = team2)
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM (
  SELECT DISTINCT 'team1' AS column_name, team1 AS value FROM tr UNION SELECT 'team2', team2 FROM tr UNION SELECT 'venue', venue FROM tr
) WHERE value IS NOT NULL
