SELECT d.*, m.id, m.season, m."date", m.city, m.venue, m.winner, m.toss_winner, m.toss_decision, m.result, m.result_margin
FROM d LEFT JOIN m ON m.id = d.match_id
