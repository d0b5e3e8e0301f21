-- The statistics and ranks of the factors for which a symbol has any beta.
SELECT symbol, factor, count(*) AS observations, avg(beta) AS mean_beta, stddev_samp(beta) AS volatility,
    min(beta) AS min_beta, max(beta) AS max_beta, quantile_cont(beta, [0.25, 0.5, 0.75]) AS quartiles,
    row_number() OVER (PARTITION BY symbol ORDER BY round(abs(avg(beta)), 12) DESC, factor)::INT AS place,
    row_number() OVER (
        PARTITION BY symbol ORDER BY round(stddev_samp(beta), 12) DESC NULLS LAST, factor)::INT AS volatility_rank
FROM stored_cells WHERE symbol IS NOT NULL AND beta IS NOT NULL GROUP BY symbol, factor
