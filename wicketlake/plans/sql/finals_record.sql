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
, r AS (SELECT champion AS team, 1 AS w, 0 AS l FROM champ UNION ALL SELECT runner_up, 0, 1 FROM champ)
SELECT team, CAST(sum(w) + sum(l) AS BIGINT) AS finals_played, CAST(sum(w) AS BIGINT) AS finals_won, CAST(sum(l) AS BIGINT) AS finals_lost
FROM r GROUP BY team
