SELECT season, CAST(count(*) AS BIGINT) AS matches FROM m GROUP BY season
