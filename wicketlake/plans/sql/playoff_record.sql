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
, rk AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY points DESC, nrr DESC, team) AS rank FROM pts WHERE season <> 0),
c AS (SELECT team, CAST(count(*) AS BIGINT) AS seasons_played, CAST(count(*) FILTER (WHERE rank <= 4) AS BIGINT) AS seasons_qualified FROM rk GROUP BY team)
SELECT *, (round_even(((CAST(seasons_qualified AS DOUBLE) / NULLIF(seasons_played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS qualify_pct FROM c
