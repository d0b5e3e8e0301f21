-- The factors of each index by falling volatility.
SELECT index_name, factor, stddev_samp(beta) AS volatility,
    row_number() OVER (
        PARTITION BY index_name ORDER BY round(stddev_samp(beta), 12) DESC NULLS LAST, factor)::INT AS volatility_rank
FROM series GROUP BY index_name, factor
