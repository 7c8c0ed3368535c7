, names AS (SELECT DISTINCT raw_name FROM (
  SELECT team1 AS raw_name FROM cricket_matches UNION ALL SELECT team2 FROM cricket_matches
  UNION ALL SELECT toss_winner FROM cricket_matches UNION ALL SELECT winner FROM cricket_matches
  UNION ALL SELECT batting_team FROM deliveries UNION ALL SELECT bowling_team FROM deliveries) WHERE raw_name IS NOT NULL)
SELECT raw_name, coalesce(al.new_name, raw_name) AS team, al.new_name IS NOT NULL AS aliased FROM names LEFT JOIN al ON al.old_name = names.raw_name
