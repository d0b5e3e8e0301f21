SELECT index_name, factor, count(*) AS dates, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(beta) AS observations, avg(beta) AS mean_beta, stddev_samp(beta) AS std_beta,
    min(beta) AS min_beta, max(beta) AS max_beta
FROM series GROUP BY ALL
