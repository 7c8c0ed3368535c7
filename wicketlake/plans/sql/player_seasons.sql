SELECT d.batsman AS player, msn.season, CAST(sum(d.batsman_runs) AS BIGINT) AS runs
FROM d JOIN msn ON msn.id = d.match_id WHERE d.batsman IS NOT NULL GROUP BY 1, 2
