SELECT batsman AS player, CAST(sum(batsman_runs) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS balls
FROM d WHERE batsman IS NOT NULL GROUP BY batsman
