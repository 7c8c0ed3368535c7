, j AS (
  SELECT deliveries.match_id, CAST(deliveries.ingested_at AS TIMESTAMP) AS ingested_at FROM deliveries JOIN cur ON cur.id = deliveries.match_id
  WHERE cur."date" IS NOT NULL AND CAST(deliveries.ingested_at AS TIMESTAMP) >= CAST(cur."date" + 2 AS TIMESTAMP)
)
SELECT match_id, CAST(count(*) AS BIGINT) AS late_balls, min(ingested_at) AS first_late_at, max(ingested_at) AS last_late_at FROM j GROUP BY 1
