SELECT index_name, snapshot_date, factor,
    if(abs(sum(weight) FILTER (c.beta IS NOT NULL)) > 1e-12,
        sum(weight * c.beta) / sum(weight) FILTER (c.beta IS NOT NULL), NULL) AS beta,
    sum(if(c.beta IS NULL, 0, abs(weight))) / nullif(sum(abs(weight)), 0) AS supported_share
FROM holdings_history JOIN stored_cells AS c USING (symbol, snapshot_date) GROUP BY ALL
