SELECT 'cricket_matches' AS table_name, 'id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "id" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'season' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "season" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'city' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "city" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'date' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "date" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'team1' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "team1" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'team2' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "team2" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'toss_winner' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "toss_winner" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'toss_decision' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "toss_decision" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'result' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "result" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'dl_applied' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "dl_applied" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'winner' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "winner" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'result_margin' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "result_margin" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'eliminator' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "eliminator" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'method' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "method" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'umpire1' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "umpire1" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'umpire2' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "umpire2" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'venue' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "venue" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'cricket_matches' AS table_name, 'ingested_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "ingested_at" IS NULL) AS BIGINT) AS nulls FROM cricket_matches
UNION ALL
SELECT 'deliveries' AS table_name, 'over' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "over" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'ball' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "ball" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'batsman' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "batsman" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'non_striker' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "non_striker" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'bowler' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "bowler" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'is_super_over' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "is_super_over" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'wide_runs' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "wide_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'bye_runs' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "bye_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'legbye_runs' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "legbye_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'noball_runs' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "noball_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'penalty_runs' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "penalty_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'batsman_runs' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "batsman_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'extra_runs' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "extra_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'total_runs' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "total_runs" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'is_wicket' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "is_wicket" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'player_dismissed' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "player_dismissed" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'dismissal_kind' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "dismissal_kind" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'fielder' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "fielder" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'extras_type' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "extras_type" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'match_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "match_id" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'inning' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "inning" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'batting_team' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "batting_team" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'bowling_team' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "bowling_team" IS NULL) AS BIGINT) AS nulls FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'ingested_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "ingested_at" IS NULL) AS BIGINT) AS nulls FROM deliveries
