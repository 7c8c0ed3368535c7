, s AS (
  SELECT team1 AS team, venue, coalesce(winner = team1, false) AS won FROM cur
  UNION ALL SELECT team2, venue, coalesce(winner = team2, false) FROM cur WHERE team2 IS DISTINCT FROM team1
),
h AS (SELECT team, venue AS home_venue FROM s WHERE team IS NOT NULL GROUP BY team, venue
      QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, venue) = 1),
c AS (
  SELECT s.team, h.home_venue,
    CAST(count(*) FILTER (WHERE s.venue = h.home_venue) AS BIGINT) AS home_played,
    CAST(count(*) FILTER (WHERE s.venue = h.home_venue AND won) AS BIGINT) AS home_won,
    CAST(count(*) FILTER (WHERE NOT coalesce(s.venue = h.home_venue, false)) AS BIGINT) AS away_played,
    CAST(count(*) FILTER (WHERE NOT coalesce(s.venue = h.home_venue, false) AND won) AS BIGINT) AS away_won
  FROM s JOIN h ON s.team = h.team GROUP BY 1, 2
)
SELECT team, home_venue, home_played, home_won, (round_even(((CAST(home_won AS DOUBLE) / NULLIF(home_played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS home_win_pct,
  away_played, away_won, (round_even(((CAST(away_won AS DOUBLE) / NULLIF(away_played, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS away_win_pct
FROM c
