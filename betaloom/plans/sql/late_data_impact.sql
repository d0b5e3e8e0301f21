WITH pairs AS (
    SELECT index_name, snapshot_date, factor, weight, weight * coalesce(beta, 0) AS amount,
        greatest(h.loaded_at, c.loaded_at) >= snapshot_date + INTERVAL 7 DAYS AS late
    FROM holdings_history AS h JOIN stored_cells AS c USING (symbol, snapshot_date)
)
SELECT index_name, snapshot_date, factor, count(*) FILTER (late) AS late_pairs,
    if(abs(sum(weight) FILTER (NOT late)) > 1e-12,
        sum(amount) FILTER (NOT late) / sum(weight) FILTER (NOT late), NULL) AS first_beta,
    if(abs(sum(weight)) > 1e-12, sum(amount) / sum(weight), NULL) AS final_beta
FROM pairs GROUP BY ALL HAVING late_pairs > 0
