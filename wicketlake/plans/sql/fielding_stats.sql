, fs AS (
  SELECT bowler AS player, false AS substitute, 'caught' AS kind FROM d WHERE dismissal_kind = 'caught and bowled'
  UNION ALL
  SELECT CASE WHEN starts_with(fielder, 'sub (') AND ends_with(fielder, ')') THEN fielder[6:-2] ELSE fielder END,
    starts_with(fielder, 'sub (') AND ends_with(fielder, ')'), dismissal_kind
  FROM d WHERE dismissal_kind IN ('caught', 'run out', 'stumped')
)
SELECT player, substitute, CAST(count(*) FILTER (WHERE kind = 'caught') AS BIGINT) AS catches,
  CAST(count(*) FILTER (WHERE kind = 'run out') AS BIGINT) AS run_outs, CAST(count(*) FILTER (WHERE kind = 'stumped') AS BIGINT) AS stumpings
FROM fs WHERE player <> '' GROUP BY 1, 2
