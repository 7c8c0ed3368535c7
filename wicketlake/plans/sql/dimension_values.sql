SELECT DISTINCT kind, value FROM (
  SELECT 'season' AS kind, CAST(season AS VARCHAR) AS value FROM m
  UNION ALL SELECT 'team', team1 FROM m
  UNION ALL SELECT 'player', batsman FROM d
  UNION ALL SELECT 'player', bowler FROM d
  UNION ALL SELECT 'venue', venue FROM m
) WHERE value IS NOT NULL AND (kind <> 'player' OR value <> '')
