, bs AS (
  SELECT batsman AS player, CAST(sum(batsman_runs) AS BIGINT) AS total_runs, CAST(count(*) AS BIGINT) AS balls_faced,
    CAST(count(DISTINCT match_id) AS BIGINT) AS matches
  FROM d WHERE batsman IS NOT NULL GROUP BY batsman
),
who AS (SELECT player FROM bs ORDER BY total_runs DESC, player LIMIT 1),
inn AS (SELECT match_id, inning, batsman, sum(batsman_runs) AS score FROM d WHERE inning IN (1, 2) AND batsman IN (SELECT player FROM who) GROUP BY ALL),
ms AS (SELECT batsman AS player, CAST(count(*) FILTER (WHERE score BETWEEN 50 AND 99) AS BIGINT) AS fifties,
         CAST(count(*) FILTER (WHERE score >= 100) AS BIGINT) AS hundreds, CAST(max(score) AS BIGINT) AS best FROM inn GROUP BY 1),
ws AS (
  SELECT bowler AS player, CAST(sum(total_runs) AS BIGINT) AS rc,
    count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal,
    CAST(count(*) FILTER (WHERE is_wicket = 1) AS BIGINT) AS wickets
  FROM d WHERE bowler IN (SELECT player FROM who) GROUP BY 1
),
sp AS (SELECT bowler, sum(is_wicket) AS w FROM d WHERE inning IN (1, 2) AND bowler IN (SELECT player FROM who) GROUP BY match_id, inning, bowler),
hl AS (SELECT bowler AS player, CAST(count(*) FILTER (WHERE w = 4) AS BIGINT) AS four_wicket_hauls,
         CAST(count(*) FILTER (WHERE w >= 5) AS BIGINT) AS five_wicket_hauls FROM sp GROUP BY 1)
SELECT who.player, bs.total_runs, bs.balls_faced,
  round_even(CAST(bs.total_runs AS DOUBLE) / NULLIF(bs.balls_faced, 0) * 100 * 100.0, 0) / 100.0 + 0.0 AS strike_rate,
  round_even(CAST(bs.total_runs AS DOUBLE) / NULLIF(bs.matches, 0) * 100.0, 0) / 100.0 + 0.0 AS average,
  ms.fifties, ms.hundreds, ms.best, ws.wickets,
  round_even(CAST(ws.rc AS DOUBLE) / NULLIF(ws.legal / 6.0, 0) * 100.0, 0) / 100.0 + 0.0 AS economy_rate,
  round_even(CAST(ws.rc AS DOUBLE) / NULLIF(ws.wickets, 0) * 100.0, 0) / 100.0 + 0.0 AS bowling_average,
  hl.four_wicket_hauls, hl.five_wicket_hauls
FROM who JOIN bs USING (player) LEFT JOIN ms USING (player) LEFT JOIN ws USING (player) LEFT JOIN hl USING (player)
