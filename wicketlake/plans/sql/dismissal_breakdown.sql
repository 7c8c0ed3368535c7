SELECT msn.season, d.dismissal_kind, NULLIF(CASE WHEN d.dismissal_kind = 'run out' THEN d.fielder
    WHEN d.dismissal_kind IN ('retired hurt', 'retired out', 'obstructing the field') THEN NULL ELSE d.bowler END, '') AS player,
  CAST(count(*) AS BIGINT) AS dismissals
FROM d JOIN msn ON msn.id = d.match_id WHERE d.dismissal_kind <> '' GROUP BY 1, 2, 3
