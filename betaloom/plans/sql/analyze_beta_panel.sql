WITH dates AS (SELECT snapshot_date, count(*) AS n FROM beta_history GROUP BY ALL)
SELECT coalesce(sum(n), 0)::BIGINT AS row_count, (SELECT count(DISTINCT symbol) FROM beta_history) AS symbols,
    count(*) AS dates, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    avg(n) AS mean_rows_per_date, min(n) AS min_rows_per_date, max(n) AS max_rows_per_date,
    (SELECT count(symbol) / nullif(count(DISTINCT symbol), 0) FROM beta_history) AS mean_rows_per_symbol,
    (SELECT min(beta) FROM stored_cells) AS min_beta, (SELECT max(beta) FROM stored_cells) AS max_beta,
    (SELECT avg(size) FROM (SELECT avg(abs(beta)) AS size FROM stored_cells GROUP BY factor)) AS mean_abs_beta
FROM dates
