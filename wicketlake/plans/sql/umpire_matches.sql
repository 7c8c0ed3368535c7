SELECT umpire, season, CAST(count(*) AS BIGINT) AS matches FROM (
  SELECT id, season, umpire1 AS umpire FROM cur UNION SELECT id, season, umpire2 FROM cur
) WHERE umpire IS NOT NULL GROUP BY 1, 2
