SELECT team, season, CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won
FROM tm WHERE team IS NOT NULL GROUP BY team, season
