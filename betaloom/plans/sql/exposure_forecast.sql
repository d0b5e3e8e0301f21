WITH steps AS (
    SELECT *, lag(beta) OVER (PARTITION BY index_name, factor ORDER BY snapshot_date) AS earlier
    FROM series WHERE beta IS NOT NULL
)
SELECT index_name, factor, count(earlier) AS pairs, max(snapshot_date) AS last_date,
    if(count(earlier) >= 8 AND stddev_samp(earlier) >= 1e-6, regr_slope(beta, earlier), NULL) AS slope,
    if(slope IS NULL, NULL, regr_intercept(beta, earlier)) AS intercept,
    coalesce(intercept + slope * arg_max(beta, snapshot_date), arg_max(beta, snapshot_date)) AS forecast
FROM steps GROUP BY index_name, factor
