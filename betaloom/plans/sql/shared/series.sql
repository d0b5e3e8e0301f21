-- The weighted mean beta of each index, date and factor.
SELECT index_name, snapshot_date, factor,
    if(abs(sum(weight)) > 1e-12, sum(weight * coalesce(beta, 0)) / sum(weight), NULL) AS beta,
    count(*) AS pairs, count(beta) AS supporting_pairs, sum(weight) AS total_weight
FROM holdings_history JOIN stored_cells USING (symbol, snapshot_date)
GROUP BY ALL
