SELECT factor::INT AS factor, count(beta) AS observations, avg(beta) AS mean_beta, stddev_samp(beta) AS std_beta,
    min(beta) AS min_beta, quantile_cont(beta, 0.25) AS q25, quantile_cont(beta, 0.5) AS q50,
    quantile_cont(beta, 0.75) AS q75, max(beta) AS max_beta, avg(abs(beta)) AS mean_abs_beta
FROM generate_series(1, 88) AS f(factor) LEFT JOIN stored_cells USING (factor) GROUP BY 1
