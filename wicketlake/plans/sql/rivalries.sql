, teams AS (SELECT DISTINCT team FROM tm WHERE team IS NOT NULL),
met AS (SELECT team, opponent, count(*) AS played, count(*) FILTER (WHERE won) AS won FROM tm GROUP BY 1, 2),
h AS (
  SELECT met.team, met.opponent, played, won, played - won AS lost, (round_even(((CAST(won AS DOUBLE) / NULLIF(played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS win_pct
  FROM met JOIN teams a ON a.team = met.team JOIN teams b ON b.team = met.opponent WHERE met.team <> met.opponent AND played > 0
)
SELECT team,
  arg_min(opponent, (-win_pct, -played, opponent)) AS best_opponent,
  arg_min(opponent, (win_pct, -played, opponent)) AS worst_opponent,
  arg_min(opponent, (-played, opponent)) AS most_played_opponent,
  CAST(count(*) FILTER (WHERE won = lost) AS BIGINT) AS level_rivalries
FROM h GROUP BY team
