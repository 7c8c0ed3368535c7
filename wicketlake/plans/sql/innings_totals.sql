, t AS (SELECT match_id, inning, batting_team, CAST(sum(total_runs) AS BIGINT) AS runs, CAST(sum(is_wicket) AS BIGINT) AS wickets,
        CAST(count(*) AS BIGINT) AS balls FROM d GROUP BY ALL)
SELECT t.match_id, t.inning, t.batting_team, msn.season, runs, wickets, balls FROM t LEFT JOIN msn ON msn.id = t.match_id
