, tr AS (
  SELECT id, "date", team1, team2, venue, toss_winner, toss_decision, winner, CAST(CASE WHEN winner = team1 THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM m WHERE winner IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL AND venue IS NOT NULL AND (winner = team1 OR winner = team2)
)
, trate AS (
  SELECT t AS team, CASE WHEN sum(w) > 0 AND sum(n1) > 0 AND sum(n2) > 0 THEN sum(w) / (sum(n1) + sum(n2)) ELSE 0.5 END AS win_rate
  FROM (SELECT team1 AS t, 0 AS w, 1 AS n1, 0 AS n2 FROM tr UNION ALL SELECT team2, 0, 0, 1 FROM tr UNION ALL SELECT winner, 1, 0, 0 FROM tr)
  WHERE t IS NOT NULL GROUP BY t
),
vcnt AS (
  SELECT venue, team, count(*) AS played, count(*) FILTER (WHERE won) AS wins FROM (
    SELECT venue, team1 AS team, winner = team1 AS won FROM tr UNION ALL SELECT venue, team2, winner = team2 FROM tr
  ) GROUP BY 1, 2
),
vgrid AS (
  SELECT v.venue, t.team, coalesce(CAST(vcnt.wins AS DOUBLE) / NULLIF(vcnt.played, 0), 0.5) AS win_rate
  FROM (SELECT DISTINCT venue FROM tr) v CROSS JOIN (SELECT DISTINCT team1 AS team FROM tr) t
  LEFT JOIN vcnt ON vcnt.venue = v.venue AND vcnt.team = t.team
),
hgrid AS (
  SELECT a.team_a, b.team_b,
    coalesce((SELECT CAST(count(*) FILTER (WHERE winner = a.team_a) AS DOUBLE) / NULLIF(count(*), 0) FROM tr
              WHERE (team1 = a.team_a AND team2 = b.team_b) OR (team1 = b.team_b AND team2 = a.team_a)), 0.5) AS win_rate
  FROM (SELECT DISTINCT team1 AS team_a FROM tr) a CROSS JOIN (SELECT DISTINCT team2 AS team_b FROM tr) b
  WHERE a.team_a <> b.team_b
),
feat AS (
  SELECT tr.id, tr.target, tr.team1, tr.team2, tr.venue,
    coalesce(t1.win_rate, 0.5) AS team1_win_rate, coalesce(t2.win_rate, 0.5) AS team2_win_rate,
    coalesce(v1.win_rate, 0.5) AS venue_team1_win_rate, coalesce(v2.win_rate, 0.5) AS venue_team2_win_rate,
    coalesce(h.win_rate, 0.5) AS h2h_team1_win_rate,
    CAST(CASE WHEN tr.toss_winner = tr.team1 THEN 1 ELSE 0 END AS INTEGER) AS is_toss_winner_team1,
    CAST(CASE WHEN tr.toss_decision = 'bat' THEN 1 ELSE 0 END AS INTEGER) AS is_toss_decision_bat
  FROM tr
  LEFT JOIN trate t1 ON t1.team = tr.team1 LEFT JOIN trate t2 ON t2.team = tr.team2
  LEFT JOIN vgrid v1 ON v1.venue = tr.venue AND v1.team = tr.team1
  LEFT JOIN vgrid v2 ON v2.venue = tr.venue AND v2.team = tr.team2
  LEFT JOIN hgrid h ON h.team_a = tr.team1 AND h.team_b = tr.team2
),
pred AS (SELECT target AS actual, CASE WHEN team1_win_rate > team2_win_rate THEN 1 ELSE 0 END AS predicted FROM feat),
cm AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM pred
)
, r AS (
  SELECT n, tp + fn AS s1, tn + fp AS s0,
    coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0) AS p1, coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0.0) AS r1,
    coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fn, 0), 0.0) AS p0, coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0), 0.0) AS r0
  FROM cm
),
f AS (SELECT *, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0.0) AS f1, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0.0) AS f0 FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(n, 0), 0.0), coalesce((r0 * s0 + r1 * s1) / NULLIF(n, 0), 0.0),
  coalesce((f0 * s0 + f1 * s1) / NULLIF(n, 0), 0.0), CAST(n AS BIGINT) FROM f
