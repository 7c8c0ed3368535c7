, rec AS (SELECT * FROM cur WHERE season <> 0),
s AS (SELECT season, team1 AS team, winner FROM rec UNION ALL SELECT season, team2, winner FROM rec WHERE team2 IS DISTINCT FROM team1),
base AS (
  SELECT season, team, CAST(count(*) AS BIGINT) AS played,
    CAST(count(*) FILTER (WHERE winner = team) AS BIGINT) AS won,
    CAST(count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS no_result
  FROM s WHERE team IS NOT NULL GROUP BY 1, 2
),
side AS (
  SELECT match_id, inning, batting_team, bowling_team, CAST(sum(total_runs) AS BIGINT) AS runs,
    count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal,
    sum(is_wicket) AS w
  FROM d WHERE inning IN (1, 2) AND NOT coalesce(is_super_over = 1, false) GROUP BY ALL
),
side2 AS (
  SELECT *, CASE WHEN sum(w) OVER (PARTITION BY match_id, inning) >= 10 THEN 120 ELSE legal END AS balls FROM side
),
recb AS (SELECT rec.season, side2.* FROM rec JOIN side2 ON side2.match_id = rec.id WHERE rec.winner IS NOT NULL),
fa AS (
  SELECT season, team, sum(rf) AS rf, sum(bf) AS bf, sum(ra) AS ra, sum(ba) AS ba FROM (
    SELECT season, batting_team AS team, runs AS rf, balls AS bf, 0 AS ra, 0 AS ba FROM recb
    UNION ALL SELECT season, bowling_team, 0, 0, runs, balls FROM recb
  ) WHERE team IS NOT NULL GROUP BY 1, 2
)
SELECT base.season, base.team, played, won, played - won - no_result AS lost, no_result, 2 * won + no_result AS points,
  (round_even((CAST(rf AS DOUBLE) / NULLIF(bf / 6.0, 0) - CAST(ra AS DOUBLE) / NULLIF(ba / 6.0, 0)) * 1000.0, 0) / 1000.0 + 0.0) AS nrr
FROM base LEFT JOIN fa ON fa.season = base.season AND fa.team = base.team
