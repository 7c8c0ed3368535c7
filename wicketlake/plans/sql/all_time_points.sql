, side AS (SELECT match_id, batting_team, bowling_team, CAST(sum(total_runs) AS BIGINT) AS runs, count(*) AS balls FROM d GROUP BY ALL),
recb AS (SELECT side.* FROM m JOIN side ON side.match_id = m.id),
fa AS (
  SELECT team, sum(rf) AS rf, sum(bf) AS bf, sum(ra) AS ra, sum(ba) AS ba FROM (
    SELECT batting_team AS team, runs AS rf, balls AS bf, 0 AS ra, 0 AS ba FROM recb
    UNION ALL SELECT bowling_team, 0, 0, runs, balls FROM recb
  ) WHERE team IS NOT NULL GROUP BY team
),
base AS (SELECT team, CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won FROM tmr WHERE team IS NOT NULL GROUP BY team)
SELECT base.team, played, won, played - won AS lost, 2 * won AS points,
  (round_even((coalesce(CAST(rf AS DOUBLE) / NULLIF(bf / 6.0, 0), 0.0) - coalesce(CAST(ra AS DOUBLE) / NULLIF(ba / 6.0, 0), 0.0)) * 1000.0, 0) / 1000.0 + 0.0) AS nrr
FROM base LEFT JOIN fa USING (team)
