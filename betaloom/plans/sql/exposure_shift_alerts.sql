SELECT index_name, factor, snapshot_date, beta, avg(beta) OVER past AS trailing_mean,
    stddev_samp(beta) OVER past AS trailing_std, (beta - trailing_mean) / trailing_std AS score
FROM series WHERE beta IS NOT NULL
WINDOW past AS (PARTITION BY index_name, factor ORDER BY snapshot_date ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 13 AND trailing_std >= 1e-6 AND abs(score) > 3
