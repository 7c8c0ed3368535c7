, c AS (SELECT count(*) AS decided, count(*) FILTER (WHERE result = 'runs') AS r, count(*) FILTER (WHERE result = 'wickets') AS w
        FROM m WHERE result IN ('runs', 'wickets'))
SELECT CAST(decided AS BIGINT) AS decided, (round_even(((CAST(r AS DOUBLE) / NULLIF(decided, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS bat_first_pct,
  (round_even(((CAST(w AS DOUBLE) / NULLIF(decided, 0)) * 100) * 10.0, 0) / 10.0 + 0.0) AS chase_pct FROM c
