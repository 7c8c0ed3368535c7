, side AS (
  SELECT match_id, batting_team, bowling_team, CAST(sum(total_runs) AS BIGINT) AS runs, count(*) AS balls
  FROM d GROUP BY ALL
),
recb AS (SELECT m.season, side.* FROM m JOIN side ON side.match_id = m.id),
fa AS (
  SELECT season, team, sum(rf) AS rf, sum(bf) AS bf, sum(ra) AS ra, sum(ba) AS ba FROM (
    SELECT season, batting_team AS team, runs AS rf, balls AS bf, 0 AS ra, 0 AS ba FROM recb
    UNION ALL
    SELECT season, bowling_team, 0, 0, runs, balls FROM recb
  ) WHERE team IS NOT NULL GROUP BY season, team
),
base AS (
  SELECT season, team, CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won
  FROM tmr WHERE team IS NOT NULL GROUP BY season, team
),
pts AS (
  SELECT base.season, base.team, played, won, played - won AS lost, 2 * won AS points,
    (round_even((coalesce(CAST(rf AS DOUBLE) / NULLIF(bf / 6.0, 0), 0.0) - coalesce(CAST(ra AS DOUBLE) / NULLIF(ba / 6.0, 0), 0.0)) * 1000.0, 0) / 1000.0 + 0.0) AS nrr
  FROM base LEFT JOIN fa ON base.season = fa.season AND base.team = fa.team
)
, champ AS (
  SELECT season, f.id AS final_id, f."date" AS final_date, f.winner AS champion,
    CASE WHEN f.winner = f.team1 THEN f.team2 ELSE f.team1 END AS runner_up
  FROM (
    SELECT season, max({'date': "date", 'id': id, 'winner': winner, 'team1': team1, 'team2': team2}) AS f
    FROM cur
    WHERE "date" IS NOT NULL AND season <> 0 AND (winner = team1 OR winner = team2)
    GROUP BY season
  )
)
, rk AS (SELECT season, team FROM pts QUALIFY row_number() OVER (PARTITION BY season ORDER BY points DESC, nrr DESC, team) = 1),
bs AS (SELECT d.*, msn.season FROM d JOIN msn ON msn.id = d.match_id WHERE msn.season <> 0),
r AS (SELECT season, batsman AS p, sum(batsman_runs) AS n FROM bs WHERE batsman IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY season ORDER BY sum(batsman_runs) DESC, batsman) = 1),
w AS (SELECT season, bowler AS p, sum(is_wicket) AS n FROM bs WHERE bowler IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY season ORDER BY sum(is_wicket) DESC, bowler) = 1),
cnt AS (SELECT season, CAST(count(*) AS BIGINT) AS matches FROM cur WHERE season <> 0 GROUP BY season)
SELECT cnt.season, matches, champ.champion, champ.runner_up, rk.team AS table_topper,
  r.p AS orange_player, CAST(r.n AS BIGINT) AS orange_runs, w.p AS purple_player, CAST(w.n AS BIGINT) AS purple_wickets
FROM cnt LEFT JOIN champ USING (season) LEFT JOIN rk USING (season) LEFT JOIN r USING (season) LEFT JOIN w USING (season)
