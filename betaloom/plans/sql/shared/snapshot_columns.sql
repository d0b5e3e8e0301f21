-- The tallies of each value column that has cells.
SELECT file_id, position, count(*) AS cells, count(beta) AS number_cells, count(field) - count(beta) AS text_cells,
    count(*) FILTER (abs(beta) > 1.5) AS out_of_range, min(beta) AS low, max(beta) AS high,
    avg(beta) AS mean, stddev_samp(beta) AS std
FROM snapshot_cells WHERE position > 2 GROUP BY ALL
