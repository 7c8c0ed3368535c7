SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM m) AS matches,
  (SELECT CAST(count(DISTINCT season) AS BIGINT) FROM m) AS seasons,
  (SELECT min(season) FROM m WHERE season <> 0) AS first_season,
  (SELECT max(season) FROM m WHERE season <> 0) AS last_season,
  (SELECT CAST(count(DISTINCT t) AS BIGINT) FROM (SELECT team1 AS t FROM m UNION ALL SELECT team2 FROM m)) AS teams,
  (SELECT CAST(coalesce(sum(total_runs), 0) AS BIGINT) FROM d) AS runs,
  (SELECT CAST(coalesce(sum(is_wicket), 0) AS BIGINT) FROM d) AS wickets,
  (SELECT CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) FROM d) AS sixes,
  (SELECT CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) FROM d) AS fours
