SELECT index_name, count(DISTINCT snapshot_date) AS dates, count(*) AS cells, count(*) - count(beta) AS null_cells,
    100 * (count(*) - count(beta)) / count(*) AS null_pct,
    count(beta) FILTER (supporting_pairs = 0) AS unsupported_cells
FROM series GROUP BY index_name
