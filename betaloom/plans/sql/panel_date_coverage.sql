SELECT snapshot_date, count(DISTINCT row_id) AS row_count, count(DISTINCT symbol) AS symbols,
    count(*) - count(beta) AS missing_cells, 100 * (count(*) - count(beta)) / count(*) AS missing_pct,
    count(*) FILTER (abs(beta) > 1.5) AS out_of_range,
    (snapshot_date - lag(snapshot_date) OVER (ORDER BY snapshot_date))::INT AS days_since_previous
FROM stored_cells GROUP BY snapshot_date
