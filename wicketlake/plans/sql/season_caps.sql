, bs AS (SELECT d.*, msn.season FROM d JOIN msn ON msn.id = d.match_id WHERE msn.season <> 0),
r AS (SELECT season, batsman AS p, sum(batsman_runs) AS n FROM bs WHERE batsman IS NOT NULL GROUP BY 1, 2),
w AS (SELECT season, bowler AS p, sum(is_wicket) AS n FROM bs WHERE bowler IS NOT NULL GROUP BY 1, 2),
rt AS (SELECT season, p, n FROM r QUALIFY row_number() OVER (PARTITION BY season ORDER BY n DESC, p) = 1),
wt AS (SELECT season, p, n FROM w QUALIFY row_number() OVER (PARTITION BY season ORDER BY n DESC, p) = 1)
SELECT coalesce(rt.season, wt.season) AS season, rt.p AS orange_player, CAST(rt.n AS BIGINT) AS orange_runs,
  wt.p AS purple_player, CAST(wt.n AS BIGINT) AS purple_wickets
FROM rt FULL OUTER JOIN wt ON rt.season = wt.season
