SELECT index_name, count(*) AS row_count, count(DISTINCT symbol) AS symbols, count(DISTINCT snapshot_date) AS dates,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    min(total) AS min_total_weight, max(total) AS max_total_weight
FROM (SELECT *, sum(weight) OVER (PARTITION BY index_name, snapshot_date) AS total FROM holdings_history)
GROUP BY index_name
