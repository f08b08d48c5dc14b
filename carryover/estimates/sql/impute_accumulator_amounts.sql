WITH lines AS (
    SELECT cumulateid, count(*) AS n, count(DISTINCT preamount) AS n_points,
           regr_intercept(ln(1 + amount), ln(1 + preamount)) AS a,
           regr_slope(ln(1 + amount), ln(1 + preamount)) AS b
    FROM accumulator_feed WHERE amount >= 0 AND preamount >= 0 GROUP BY cumulateid
)
SELECT subskey, cumulateid, applytime, preamount, coalesce(n, 0) AS n_training,
       CASE WHEN n_points > 1 AND preamount >= 0
           THEN exp(a + b * ln(1 + preamount)) - 1 END AS estimate
FROM accumulator_feed LEFT JOIN lines USING (cumulateid) WHERE amount IS NULL
