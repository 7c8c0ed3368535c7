SELECT result, CAST(count(*) AS BIGINT) AS matches FROM m WHERE result IS NOT NULL GROUP BY result
