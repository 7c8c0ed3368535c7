, dd AS (SELECT * FROM d WHERE inning IN (1, 2)),
l AS (
  SELECT match_id, inning, batsman, min(batting_team) AS batting_team,
    CAST(sum(batsman_runs) AS BIGINT) AS runs,
    CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type <> 'wides') AS BIGINT) AS balls,
    CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
    CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes
  FROM dd WHERE batsman IS NOT NULL GROUP BY match_id, inning, batsman
),
o AS (SELECT DISTINCT match_id, inning, player_dismissed AS batsman FROM dd WHERE dismissal_kind <> 'retired hurt')
SELECT l.*, o.batsman IS NOT NULL AS "out" FROM l LEFT JOIN o USING (match_id, inning, batsman)
