SELECT DISTINCT venue, CASE WHEN strpos(venue, ',') > 0 THEN trim(regexp_extract(venue, ',([^,]*)$', 1)) ELSE venue END AS city
FROM m WHERE venue IS NOT NULL
