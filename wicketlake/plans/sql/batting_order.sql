SELECT id,
  CASE WHEN toss_winner IS NULL OR NOT (toss_winner = team1 OR toss_winner = team2) THEN NULL
       WHEN toss_decision = 'bat' THEN toss_winner
       WHEN toss_winner = team1 THEN team2 ELSE team1 END AS batting_first,
  CASE WHEN toss_winner IS NULL OR NOT (toss_winner = team1 OR toss_winner = team2) THEN NULL
       WHEN toss_decision = 'bat' THEN (CASE WHEN toss_winner = team1 THEN team2 ELSE team1 END)
       ELSE toss_winner END AS fielding_first
FROM cur
