WITH
al AS (
  SELECT old_name, min(new_name) AS new_name FROM team_aliases WHERE old_name IS NOT NULL GROUP BY old_name
),
rm AS (SELECT DISTINCT * REPLACE (CAST(ingested_at AS TIMESTAMP) AS ingested_at) FROM cricket_matches),
rm2 AS (
  SELECT *,
    CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS dt,
    CASE WHEN regexp_full_match(trim(result_margin), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(result_margin) AS DOUBLE) ELSE 0.0 END AS margin
  FROM rm
),
m AS (
  SELECT
    id,
    CAST(coalesce(year(dt), 0) AS INTEGER) AS season,
    coalesce(city, 'Unknown') AS city,
    dt AS "date",
    coalesce(a1.new_name, team1) AS team1,
    coalesce(a2.new_name, team2) AS team2,
    coalesce(a3.new_name, toss_winner) AS toss_winner,
    toss_decision,
    result,
    dl_applied,
    coalesce(a4.new_name, winner) AS winner,
    margin AS result_margin,
    eliminator, method, umpire1, umpire2, venue, ingested_at,
    coalesce(result, 'Unknown') AS match_result_type
  FROM rm2
  LEFT JOIN al a1 ON rm2.team1 = a1.old_name
  LEFT JOIN al a2 ON rm2.team2 = a2.old_name
  LEFT JOIN al a3 ON rm2.toss_winner = a3.old_name
  LEFT JOIN al a4 ON rm2.winner = a4.old_name
),
rd AS (SELECT DISTINCT * REPLACE (CAST(ingested_at AS TIMESTAMP) AS ingested_at) FROM deliveries),
d AS (
  SELECT
    "over", ball, batsman, non_striker, bowler, is_super_over, wide_runs, bye_runs, legbye_runs,
    noball_runs, penalty_runs,
    CASE WHEN regexp_full_match(trim(batsman_runs), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trunc(CAST(trim(batsman_runs) AS DOUBLE)) AS INTEGER) ELSE 0 END AS batsman_runs,
    CASE WHEN regexp_full_match(trim(extra_runs), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trunc(CAST(trim(extra_runs) AS DOUBLE)) AS INTEGER) ELSE 0 END AS extra_runs,
    CASE WHEN regexp_full_match(trim(total_runs), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trunc(CAST(trim(total_runs) AS DOUBLE)) AS INTEGER) ELSE 0 END AS total_runs,
    CASE WHEN regexp_full_match(trim(is_wicket), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trunc(CAST(trim(is_wicket) AS DOUBLE)) AS INTEGER) ELSE 0 END AS is_wicket,
    coalesce(player_dismissed, '') AS player_dismissed,
    coalesce(dismissal_kind, '') AS dismissal_kind,
    coalesce(fielder, '') AS fielder,
    extras_type, match_id, inning,
    coalesce(b1.new_name, batting_team) AS batting_team,
    coalesce(b2.new_name, bowling_team) AS bowling_team,
    ingested_at
  FROM rd
  LEFT JOIN al b1 ON rd.batting_team = b1.old_name
  LEFT JOIN al b2 ON rd.bowling_team = b2.old_name
),
mlatest AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_latest
  FROM (
    SELECT DISTINCT * FROM (
      SELECT * FROM m QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY id)
    )
  )
),
cur AS (SELECT * EXCLUDE (n_latest) FROM mlatest WHERE n_latest = 1),
tm AS (
  SELECT id, team1 AS team, team2 AS opponent, season, "date", venue,
         coalesce(winner = team1, false) AS won, coalesce(toss_winner = team1, false) AS won_toss,
         winner IS NULL AS no_result
  FROM m
  UNION ALL
  SELECT id, team2, team1, season, "date", venue,
         coalesce(winner = team2, false), coalesce(toss_winner = team2, false), winner IS NULL
  FROM m
),
tmr AS (
  SELECT id, team1 AS team, team2 AS opponent, season, "date", venue,
         coalesce(winner = team1, false) AS won, coalesce(toss_winner = team1, false) AS won_toss,
         winner IS NULL AS no_result
  FROM m
  UNION ALL
  SELECT id, team2, team1, season, "date", venue,
         coalesce(winner = team2, false), coalesce(toss_winner = team2, false), winner IS NULL
  FROM m WHERE team2 IS DISTINCT FROM team1
),
msn AS (SELECT id, max("date") AS match_date, max(season) AS season FROM m GROUP BY id)
