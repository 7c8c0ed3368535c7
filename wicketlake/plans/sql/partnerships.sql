, pos AS (SELECT match_id, inning, "over", ball, sum(total_runs) AS r, sum(is_wicket) AS w, count(*) AS n FROM d WHERE inning IN (1, 2) GROUP BY ALL),
st AS (SELECT *, CAST(coalesce(sum(w) OVER (PARTITION BY match_id, inning ORDER BY "over", ball ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS stand FROM pos)
SELECT match_id, inning, stand, CAST(sum(r) AS BIGINT) AS runs, CAST(sum(n) AS BIGINT) AS balls FROM st GROUP BY ALL
