-- The correlations among the ten most volatile factors of each index.
WITH chosen AS (SELECT * FROM series JOIN series_ranks USING (index_name, factor) WHERE volatility_rank <= 10)
SELECT index_name, a.factor AS factor_a, b.factor AS factor_b, count(a.beta + b.beta) AS observations,
    if(stddev_samp(a.beta) >= 1e-9 AND stddev_samp(b.beta) >= 1e-9, corr(a.beta, b.beta), NULL) AS correlation,
    greatest(a.volatility_rank, b.volatility_rank) AS worst_rank
FROM chosen AS a JOIN chosen AS b USING (index_name, snapshot_date)
GROUP BY ALL
