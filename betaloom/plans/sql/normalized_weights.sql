SELECT *, if(abs(total_weight) > 1e-12, weight / total_weight, NULL) AS share
FROM (
    SELECT index_name, snapshot_date, symbol, sum(h.weight) AS weight,
        sum(sum(h.weight)) OVER (PARTITION BY index_name, snapshot_date) AS total_weight
    FROM holdings_history AS h GROUP BY index_name, snapshot_date, symbol)
