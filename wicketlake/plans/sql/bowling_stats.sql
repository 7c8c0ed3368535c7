, ws AS (
  SELECT bowler AS player,
    CAST(sum(total_runs) AS BIGINT) AS runs_conceded,
    CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal,
    CAST(count(*) FILTER (WHERE is_wicket = 1) AS BIGINT) AS wickets,
    CAST(count(DISTINCT match_id) AS BIGINT) AS matches
  FROM d WHERE bowler IS NOT NULL GROUP BY bowler
),
wstats AS (
  SELECT player, runs_conceded, legal / 6.0 AS overs_bowled, wickets, matches,
    (round_even(((CAST(runs_conceded AS DOUBLE) / NULLIF(legal / 6.0, 0))) * 100.0, 0) / 100.0 + 0.0) AS economy_rate,
    (round_even(((CAST(runs_conceded AS DOUBLE) / NULLIF(wickets, 0))) * 100.0, 0) / 100.0 + 0.0) AS bowling_average
  FROM ws
)
SELECT * FROM wstats
