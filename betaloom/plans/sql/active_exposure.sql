WITH broadest AS (
    SELECT index_name AS benchmark FROM holdings_history GROUP BY 1 ORDER BY count(*) DESC, index_name LIMIT 1
), active AS (
    SELECT s.index_name, factor, benchmark, snapshot_date, s.beta - b.beta AS gap
    FROM series AS s JOIN series AS b USING (snapshot_date, factor) JOIN broadest ON b.index_name = benchmark
    WHERE s.index_name != benchmark AND s.beta - b.beta IS NOT NULL
)
SELECT index_name, factor, benchmark, count(*) AS observations, avg(gap) AS mean_active,
    stddev_samp(gap) AS std_active, arg_max(gap, snapshot_date) AS last_active
FROM active GROUP BY ALL
