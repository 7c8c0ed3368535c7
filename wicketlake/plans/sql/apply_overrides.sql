, ts0 AS (
  SELECT team, CAST(count(*) AS BIGINT) AS matches_played,
    CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
    CAST(count(*) FILTER (WHERE won_toss) AS BIGINT) AS toss_wins,
    CAST(count(*) FILTER (WHERE won_toss AND won) AS BIGINT) AS toss_and_match_wins
  FROM tmr WHERE team IS NOT NULL GROUP BY team
),
tstats AS (
  SELECT team, matches_played, wins, matches_played - wins AS losses,
    (round_even(((CAST(wins AS DOUBLE) / NULLIF(matches_played, 0)) * 100) * 100.0, 0) / 100.0 + 0.0) AS win_pct, toss_wins, toss_and_match_wins
  FROM ts0
)
, o AS (SELECT team, max(win_pct) AS curated FROM team_overrides WHERE team IS NOT NULL GROUP BY team)
SELECT tstats.team, coalesce(o.curated, tstats.win_pct) AS win_pct,
  CASE WHEN o.curated IS NOT NULL THEN 'curated' ELSE 'computed' END AS source
FROM tstats LEFT JOIN o USING (team)
