SELECT match_id, inning, "over", ball, batsman, bowler,
  CAST(CASE WHEN extras_type = 'wides' THEN extra_runs ELSE 0 END AS INTEGER) AS wides,
  CAST(CASE WHEN extras_type = 'noballs' THEN extra_runs ELSE 0 END AS INTEGER) AS noballs,
  CAST(CASE WHEN extras_type = 'byes' THEN extra_runs ELSE 0 END AS INTEGER) AS byes,
  CAST(CASE WHEN extras_type = 'legbyes' THEN extra_runs ELSE 0 END AS INTEGER) AS legbyes,
  CAST(CASE WHEN extras_type = 'penalty' THEN extra_runs ELSE 0 END AS INTEGER) AS penalty,
  coalesce(total_runs = batsman_runs + extra_runs, false) AS consistent
FROM d
