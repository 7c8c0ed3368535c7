, b AS (SELECT match_id, count(*) AS balls FROM deliveries GROUP BY 1),
r AS (SELECT id AS match_id, count(*) AS records FROM cricket_matches GROUP BY 1)
SELECT coalesce(b.match_id, r.match_id) AS match_id,
  CASE WHEN r.records IS NULL THEN 'no_match_record' ELSE 'no_deliveries' END AS issue,
  CAST(coalesce(b.balls, 0) AS BIGINT) AS balls, CAST(coalesce(r.records, 0) AS BIGINT) AS records
FROM b FULL OUTER JOIN r ON b.match_id = r.match_id
WHERE (b.balls IS NULL OR r.records IS NULL) AND coalesce(b.match_id, r.match_id) IS NOT NULL
