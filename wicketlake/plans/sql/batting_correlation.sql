, bs AS (
  SELECT batsman AS player,
    CAST(sum(batsman_runs) AS BIGINT) AS total_runs,
    CAST(count(*) AS BIGINT) AS balls_faced,
    CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
    CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes,
    CAST(count(DISTINCT match_id) AS BIGINT) AS matches
  FROM d WHERE batsman IS NOT NULL GROUP BY batsman
),
bstats AS (
  SELECT *, (round_even(((CAST(total_runs AS DOUBLE) / NULLIF(balls_faced, 0)) * 100) * 100.0, 0) / 100.0 + 0.0) AS strike_rate,
         (round_even(((CAST(total_runs AS DOUBLE) / NULLIF(matches, 0))) * 100.0, 0) / 100.0 + 0.0) AS average
  FROM bs
)
SELECT 'total_runs' AS x, 'total_runs' AS y, CASE WHEN count(total_runs) >= 2 AND var_pop(CAST(total_runs AS DOUBLE)) > 0 THEN 1.0 END AS r FROM bstats
UNION ALL
SELECT 'total_runs' AS x, 'balls_faced' AS y, CASE WHEN count(*) FILTER (WHERE total_runs IS NOT NULL AND balls_faced IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(balls_faced AS DOUBLE), CAST(total_runs AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(balls_faced AS DOUBLE), CAST(total_runs AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'total_runs' AS x, 'fours' AS y, CASE WHEN count(*) FILTER (WHERE total_runs IS NOT NULL AND fours IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(fours AS DOUBLE), CAST(total_runs AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(fours AS DOUBLE), CAST(total_runs AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'total_runs' AS x, 'sixes' AS y, CASE WHEN count(*) FILTER (WHERE total_runs IS NOT NULL AND sixes IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(sixes AS DOUBLE), CAST(total_runs AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(sixes AS DOUBLE), CAST(total_runs AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'total_runs' AS x, 'matches' AS y, CASE WHEN count(*) FILTER (WHERE total_runs IS NOT NULL AND matches IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(matches AS DOUBLE), CAST(total_runs AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(matches AS DOUBLE), CAST(total_runs AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'total_runs' AS x, 'strike_rate' AS y, CASE WHEN count(*) FILTER (WHERE total_runs IS NOT NULL AND strike_rate IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(strike_rate AS DOUBLE), CAST(total_runs AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(strike_rate AS DOUBLE), CAST(total_runs AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'total_runs' AS x, 'average' AS y, CASE WHEN count(*) FILTER (WHERE total_runs IS NOT NULL AND average IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(average AS DOUBLE), CAST(total_runs AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(average AS DOUBLE), CAST(total_runs AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'balls_faced' AS x, 'total_runs' AS y, CASE WHEN count(*) FILTER (WHERE balls_faced IS NOT NULL AND total_runs IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(total_runs AS DOUBLE), CAST(balls_faced AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(total_runs AS DOUBLE), CAST(balls_faced AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'balls_faced' AS x, 'balls_faced' AS y, CASE WHEN count(balls_faced) >= 2 AND var_pop(CAST(balls_faced AS DOUBLE)) > 0 THEN 1.0 END AS r FROM bstats
UNION ALL
SELECT 'balls_faced' AS x, 'fours' AS y, CASE WHEN count(*) FILTER (WHERE balls_faced IS NOT NULL AND fours IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(fours AS DOUBLE), CAST(balls_faced AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(fours AS DOUBLE), CAST(balls_faced AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'balls_faced' AS x, 'sixes' AS y, CASE WHEN count(*) FILTER (WHERE balls_faced IS NOT NULL AND sixes IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(sixes AS DOUBLE), CAST(balls_faced AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(sixes AS DOUBLE), CAST(balls_faced AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'balls_faced' AS x, 'matches' AS y, CASE WHEN count(*) FILTER (WHERE balls_faced IS NOT NULL AND matches IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(matches AS DOUBLE), CAST(balls_faced AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(matches AS DOUBLE), CAST(balls_faced AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'balls_faced' AS x, 'strike_rate' AS y, CASE WHEN count(*) FILTER (WHERE balls_faced IS NOT NULL AND strike_rate IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(strike_rate AS DOUBLE), CAST(balls_faced AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(strike_rate AS DOUBLE), CAST(balls_faced AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'balls_faced' AS x, 'average' AS y, CASE WHEN count(*) FILTER (WHERE balls_faced IS NOT NULL AND average IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(average AS DOUBLE), CAST(balls_faced AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(average AS DOUBLE), CAST(balls_faced AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'fours' AS x, 'total_runs' AS y, CASE WHEN count(*) FILTER (WHERE fours IS NOT NULL AND total_runs IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(total_runs AS DOUBLE), CAST(fours AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(total_runs AS DOUBLE), CAST(fours AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'fours' AS x, 'balls_faced' AS y, CASE WHEN count(*) FILTER (WHERE fours IS NOT NULL AND balls_faced IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(balls_faced AS DOUBLE), CAST(fours AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(balls_faced AS DOUBLE), CAST(fours AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'fours' AS x, 'fours' AS y, CASE WHEN count(fours) >= 2 AND var_pop(CAST(fours AS DOUBLE)) > 0 THEN 1.0 END AS r FROM bstats
UNION ALL
SELECT 'fours' AS x, 'sixes' AS y, CASE WHEN count(*) FILTER (WHERE fours IS NOT NULL AND sixes IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(sixes AS DOUBLE), CAST(fours AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(sixes AS DOUBLE), CAST(fours AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'fours' AS x, 'matches' AS y, CASE WHEN count(*) FILTER (WHERE fours IS NOT NULL AND matches IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(matches AS DOUBLE), CAST(fours AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(matches AS DOUBLE), CAST(fours AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'fours' AS x, 'strike_rate' AS y, CASE WHEN count(*) FILTER (WHERE fours IS NOT NULL AND strike_rate IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(strike_rate AS DOUBLE), CAST(fours AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(strike_rate AS DOUBLE), CAST(fours AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'fours' AS x, 'average' AS y, CASE WHEN count(*) FILTER (WHERE fours IS NOT NULL AND average IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(average AS DOUBLE), CAST(fours AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(average AS DOUBLE), CAST(fours AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'sixes' AS x, 'total_runs' AS y, CASE WHEN count(*) FILTER (WHERE sixes IS NOT NULL AND total_runs IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(total_runs AS DOUBLE), CAST(sixes AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(total_runs AS DOUBLE), CAST(sixes AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'sixes' AS x, 'balls_faced' AS y, CASE WHEN count(*) FILTER (WHERE sixes IS NOT NULL AND balls_faced IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(balls_faced AS DOUBLE), CAST(sixes AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(balls_faced AS DOUBLE), CAST(sixes AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'sixes' AS x, 'fours' AS y, CASE WHEN count(*) FILTER (WHERE sixes IS NOT NULL AND fours IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(fours AS DOUBLE), CAST(sixes AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(fours AS DOUBLE), CAST(sixes AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'sixes' AS x, 'sixes' AS y, CASE WHEN count(sixes) >= 2 AND var_pop(CAST(sixes AS DOUBLE)) > 0 THEN 1.0 END AS r FROM bstats
UNION ALL
SELECT 'sixes' AS x, 'matches' AS y, CASE WHEN count(*) FILTER (WHERE sixes IS NOT NULL AND matches IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(matches AS DOUBLE), CAST(sixes AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(matches AS DOUBLE), CAST(sixes AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'sixes' AS x, 'strike_rate' AS y, CASE WHEN count(*) FILTER (WHERE sixes IS NOT NULL AND strike_rate IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(strike_rate AS DOUBLE), CAST(sixes AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(strike_rate AS DOUBLE), CAST(sixes AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'sixes' AS x, 'average' AS y, CASE WHEN count(*) FILTER (WHERE sixes IS NOT NULL AND average IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(average AS DOUBLE), CAST(sixes AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(average AS DOUBLE), CAST(sixes AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'matches' AS x, 'total_runs' AS y, CASE WHEN count(*) FILTER (WHERE matches IS NOT NULL AND total_runs IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(total_runs AS DOUBLE), CAST(matches AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(total_runs AS DOUBLE), CAST(matches AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'matches' AS x, 'balls_faced' AS y, CASE WHEN count(*) FILTER (WHERE matches IS NOT NULL AND balls_faced IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(balls_faced AS DOUBLE), CAST(matches AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(balls_faced AS DOUBLE), CAST(matches AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'matches' AS x, 'fours' AS y, CASE WHEN count(*) FILTER (WHERE matches IS NOT NULL AND fours IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(fours AS DOUBLE), CAST(matches AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(fours AS DOUBLE), CAST(matches AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'matches' AS x, 'sixes' AS y, CASE WHEN count(*) FILTER (WHERE matches IS NOT NULL AND sixes IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(sixes AS DOUBLE), CAST(matches AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(sixes AS DOUBLE), CAST(matches AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'matches' AS x, 'matches' AS y, CASE WHEN count(matches) >= 2 AND var_pop(CAST(matches AS DOUBLE)) > 0 THEN 1.0 END AS r FROM bstats
UNION ALL
SELECT 'matches' AS x, 'strike_rate' AS y, CASE WHEN count(*) FILTER (WHERE matches IS NOT NULL AND strike_rate IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(strike_rate AS DOUBLE), CAST(matches AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(strike_rate AS DOUBLE), CAST(matches AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'matches' AS x, 'average' AS y, CASE WHEN count(*) FILTER (WHERE matches IS NOT NULL AND average IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(average AS DOUBLE), CAST(matches AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(average AS DOUBLE), CAST(matches AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'strike_rate' AS x, 'total_runs' AS y, CASE WHEN count(*) FILTER (WHERE strike_rate IS NOT NULL AND total_runs IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(total_runs AS DOUBLE), CAST(strike_rate AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(total_runs AS DOUBLE), CAST(strike_rate AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'strike_rate' AS x, 'balls_faced' AS y, CASE WHEN count(*) FILTER (WHERE strike_rate IS NOT NULL AND balls_faced IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(balls_faced AS DOUBLE), CAST(strike_rate AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(balls_faced AS DOUBLE), CAST(strike_rate AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'strike_rate' AS x, 'fours' AS y, CASE WHEN count(*) FILTER (WHERE strike_rate IS NOT NULL AND fours IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(fours AS DOUBLE), CAST(strike_rate AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(fours AS DOUBLE), CAST(strike_rate AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'strike_rate' AS x, 'sixes' AS y, CASE WHEN count(*) FILTER (WHERE strike_rate IS NOT NULL AND sixes IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(sixes AS DOUBLE), CAST(strike_rate AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(sixes AS DOUBLE), CAST(strike_rate AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'strike_rate' AS x, 'matches' AS y, CASE WHEN count(*) FILTER (WHERE strike_rate IS NOT NULL AND matches IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(matches AS DOUBLE), CAST(strike_rate AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(matches AS DOUBLE), CAST(strike_rate AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'strike_rate' AS x, 'strike_rate' AS y, CASE WHEN count(strike_rate) >= 2 AND var_pop(CAST(strike_rate AS DOUBLE)) > 0 THEN 1.0 END AS r FROM bstats
UNION ALL
SELECT 'strike_rate' AS x, 'average' AS y, CASE WHEN count(*) FILTER (WHERE strike_rate IS NOT NULL AND average IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(average AS DOUBLE), CAST(strike_rate AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(average AS DOUBLE), CAST(strike_rate AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'average' AS x, 'total_runs' AS y, CASE WHEN count(*) FILTER (WHERE average IS NOT NULL AND total_runs IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(total_runs AS DOUBLE), CAST(average AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(total_runs AS DOUBLE), CAST(average AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'average' AS x, 'balls_faced' AS y, CASE WHEN count(*) FILTER (WHERE average IS NOT NULL AND balls_faced IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(balls_faced AS DOUBLE), CAST(average AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(balls_faced AS DOUBLE), CAST(average AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'average' AS x, 'fours' AS y, CASE WHEN count(*) FILTER (WHERE average IS NOT NULL AND fours IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(fours AS DOUBLE), CAST(average AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(fours AS DOUBLE), CAST(average AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'average' AS x, 'sixes' AS y, CASE WHEN count(*) FILTER (WHERE average IS NOT NULL AND sixes IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(sixes AS DOUBLE), CAST(average AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(sixes AS DOUBLE), CAST(average AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'average' AS x, 'matches' AS y, CASE WHEN count(*) FILTER (WHERE average IS NOT NULL AND matches IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(matches AS DOUBLE), CAST(average AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(matches AS DOUBLE), CAST(average AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'average' AS x, 'strike_rate' AS y, CASE WHEN count(*) FILTER (WHERE average IS NOT NULL AND strike_rate IS NOT NULL) >= 2 AND NOT isnan(corr(CAST(strike_rate AS DOUBLE), CAST(average AS DOUBLE))) THEN greatest(-1.0, least(1.0, corr(CAST(strike_rate AS DOUBLE), CAST(average AS DOUBLE)))) END AS r FROM bstats
UNION ALL
SELECT 'average' AS x, 'average' AS y, CASE WHEN count(average) >= 2 AND var_pop(CAST(average AS DOUBLE)) > 0 THEN 1.0 END AS r FROM bstats
