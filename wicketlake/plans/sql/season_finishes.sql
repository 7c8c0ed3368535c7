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
, ts AS (SELECT DISTINCT team, season FROM tm WHERE team IS NOT NULL AND season <> 0),
teams AS (SELECT DISTINCT team FROM ts)
SELECT teams.team, champ.season,
  CASE WHEN teams.team = champ.champion THEN 'champion'
       WHEN teams.team = champ.runner_up THEN 'runner-up'
       WHEN ts.team IS NOT NULL THEN 'played' ELSE 'absent' END AS finish
FROM teams CROSS JOIN champ LEFT JOIN ts ON ts.team = teams.team AND ts.season = champ.season
