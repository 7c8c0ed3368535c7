, teams AS (SELECT DISTINCT team FROM (SELECT batting_team AS team FROM d UNION ALL SELECT bowling_team FROM d) WHERE team IS NOT NULL),
sc AS (SELECT batting_team AS team, batsman AS p, sum(batsman_runs) AS n FROM d WHERE batsman IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY batting_team ORDER BY sum(batsman_runs) DESC, batsman) = 1),
wk AS (SELECT bowling_team AS team, bowler AS p, sum(is_wicket) AS n FROM d WHERE bowler IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY bowling_team ORDER BY sum(is_wicket) DESC, bowler) = 1),
bsn AS (SELECT d.batting_team AS team, d.batsman AS p, msn.season, sum(d.batsman_runs) AS n
        FROM d JOIN msn ON msn.id = d.match_id WHERE d.batsman IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY d.batting_team ORDER BY sum(d.batsman_runs) DESC, d.batsman, msn.season) = 1)
SELECT teams.team, sc.p AS top_scorer, CAST(sc.n AS BIGINT) AS top_scorer_runs,
  wk.p AS top_wicket_taker, CAST(wk.n AS BIGINT) AS top_wickets,
  bsn.p AS best_season_player, bsn.season AS best_season, CAST(bsn.n AS BIGINT) AS best_season_runs
FROM teams LEFT JOIN sc USING (team) LEFT JOIN wk USING (team) LEFT JOIN bsn USING (team)
