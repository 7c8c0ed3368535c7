SELECT 'batting_stats' AS table_name, CAST(count(DISTINCT batsman) AS BIGINT) AS "rows" FROM d
UNION ALL SELECT 'bowling_stats', CAST(count(DISTINCT bowler) AS BIGINT) FROM d
UNION ALL SELECT 'team_stats', CAST(count(DISTINCT t) AS BIGINT) FROM (SELECT team1 AS t FROM m UNION ALL SELECT team2 FROM m)
