, g AS (
  SELECT team1 AS team, "date", id, winner = team1 AS win FROM cur
  WHERE "date" IS NOT NULL AND (winner = team1 OR winner = team2)
  UNION ALL
  SELECT team2, "date", id, winner = team2 FROM cur
  WHERE "date" IS NOT NULL AND (winner = team1 OR winner = team2) AND team2 IS DISTINCT FROM team1
),
isl AS (
  SELECT team, win,
    row_number() OVER (PARTITION BY team ORDER BY "date", id) - row_number() OVER (PARTITION BY team, win ORDER BY "date", id) AS grp
  FROM g WHERE team IS NOT NULL
),
runs AS (SELECT team, win, grp, count(*) AS n FROM isl GROUP BY ALL)
SELECT team, CAST(coalesce(max(n) FILTER (WHERE win), 0) AS BIGINT) AS longest_win_streak,
  CAST(coalesce(max(n) FILTER (WHERE NOT win), 0) AS BIGINT) AS longest_loss_streak
FROM runs GROUP BY team
