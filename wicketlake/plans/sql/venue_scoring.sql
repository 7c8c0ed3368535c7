, p AS (
  SELECT match_id, count(*) FILTER (WHERE inning = 1) AS first_rows,
    sum(total_runs) FILTER (WHERE inning = 1) AS first_runs, sum(total_runs) AS runs,
    count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal
  FROM d WHERE inning IN (1, 2) GROUP BY match_id
),
v AS (
  SELECT cur.venue, count(*) FILTER (WHERE first_rows > 0) AS first_innings,
    avg(first_runs) FILTER (WHERE first_rows > 0) AS avg_first, sum(runs) AS runs, sum(legal) AS legal
  FROM p JOIN cur ON cur.id = p.match_id GROUP BY cur.venue
),
v2 AS (
  SELECT venue, CAST(first_innings AS BIGINT) AS first_innings, (round_even((avg_first) * 100.0, 0) / 100.0 + 0.0) AS avg_first_innings,
    (round_even(((CAST(runs AS DOUBLE) / NULLIF(legal / 6.0, 0))) * 100.0, 0) / 100.0 + 0.0) AS runs_per_over
  FROM v WHERE first_innings > 0
)
SELECT v2.*, (SELECT arg_max(band, low_score) FROM venue_bands b
              WHERE v2.avg_first_innings >= b.low_score AND (b.high_score IS NULL OR v2.avg_first_innings < b.high_score)) AS band
FROM v2
