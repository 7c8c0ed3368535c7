SELECT batsman, bowler, CAST(count(*) AS BIGINT) AS balls, CAST(sum(batsman_runs) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE player_dismissed = batsman
    AND dismissal_kind NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')) AS BIGINT) AS dismissals
FROM d WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY 1, 2
