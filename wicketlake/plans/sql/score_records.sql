, inn AS (
  SELECT match_id, inning, CAST(sum(total_runs) AS BIGINT) AS runs, CAST(sum(is_wicket) AS BIGINT) AS wickets,
    min(batting_team) AS team, min(bowling_team) AS opponent
  FROM d WHERE inning IN (1, 2) GROUP BY 1, 2
),
j AS (SELECT inn.*, cur.season, cur.winner FROM inn JOIN cur ON cur.id = inn.match_id WHERE inn.team IS NOT NULL),
hi AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY team ORDER BY runs DESC, wickets ASC, match_id, inning) = 1),
lo AS (SELECT * FROM j WHERE winner IS NOT NULL AND NOT (inning = 2 AND winner = team)
       QUALIFY row_number() OVER (PARTITION BY team ORDER BY runs ASC, wickets DESC, match_id, inning) = 1)
SELECT hi.team, hi.runs AS high_runs, hi.wickets AS high_wickets, hi.opponent AS high_opponent, hi.season AS high_season, hi.match_id AS high_match_id,
  lo.runs AS low_runs, lo.wickets AS low_wickets, lo.opponent AS low_opponent, lo.season AS low_season, lo.match_id AS low_match_id
FROM hi LEFT JOIN lo USING (team)
