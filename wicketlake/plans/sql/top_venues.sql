, c AS (SELECT venue, CAST(count(*) AS BIGINT) AS matches FROM m WHERE venue IS NOT NULL GROUP BY venue)
SELECT CAST(row_number() OVER (ORDER BY matches DESC, venue) AS INTEGER) AS rank, venue, matches FROM c ORDER BY matches DESC, venue LIMIT 10
