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
, c AS (SELECT team, min(code) AS code FROM team_codes GROUP BY team)
SELECT champion AS team, coalesce(c.code, upper(substring(champion, 1, 3))) AS code, CAST(count(*) AS BIGINT) AS titles
FROM champ LEFT JOIN c ON c.team = champ.champion GROUP BY champion, c.code
