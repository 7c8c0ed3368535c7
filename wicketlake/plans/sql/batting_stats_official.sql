, dd AS (SELECT * FROM d WHERE NOT coalesce(is_super_over = 1, false)),
bs AS (
  SELECT batsman AS player,
    CAST(sum(batsman_runs) AS BIGINT) AS total_runs,
    CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type <> 'wides') AS BIGINT) AS balls_faced,
    CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
    CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes,
    CAST(count(DISTINCT match_id) AS BIGINT) AS matches
  FROM dd WHERE batsman IS NOT NULL GROUP BY batsman
),
outs AS (SELECT player_dismissed AS player, count(*) AS n FROM dd WHERE dismissal_kind <> 'retired hurt' GROUP BY 1)
SELECT bs.*, CAST(coalesce(outs.n, 0) AS BIGINT) AS dismissals,
  (round_even(((CAST(total_runs AS DOUBLE) / NULLIF(balls_faced, 0)) * 100) * 100.0, 0) / 100.0 + 0.0) AS strike_rate,
  (round_even(((CAST(total_runs AS DOUBLE) / NULLIF(coalesce(outs.n, 0), 0))) * 100.0, 0) / 100.0 + 0.0) AS average
FROM bs LEFT JOIN outs USING (player)
