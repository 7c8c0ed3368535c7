, ts AS (SELECT team, season, count(*) FILTER (WHERE won) AS won FROM tm WHERE team IS NOT NULL AND season <> 0 GROUP BY 1, 2),
b AS (SELECT team, season, won FROM ts QUALIFY row_number() OVER (PARTITION BY team ORDER BY won DESC, season) = 1),
w AS (SELECT team, season, won FROM ts QUALIFY row_number() OVER (PARTITION BY team ORDER BY won ASC, season) = 1)
SELECT b.team, b.season AS best_season, CAST(b.won AS BIGINT) AS best_wins, w.season AS worst_season, CAST(w.won AS BIGINT) AS worst_wins
FROM b JOIN w USING (team)
