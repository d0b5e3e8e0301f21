WITH cells AS (
    SELECT symbol, snapshot_date, generate_subscripts(betas, 1)::INT AS factor, unnest(betas)::DOUBLE AS stock_beta
    FROM merged_panel
)
SELECT index_name, snapshot_date, factor,
    if(abs(sum(weight)) > 1e-12, sum(weight * coalesce(stock_beta, 0)) / sum(weight), NULL) AS beta,
    bool_or(action != 'kept')
        OR snapshot_date IN (SELECT snapshot_date FROM delivered_panel WHERE symbol IS NOT NULL) AS refreshed
FROM merged_holdings JOIN cells USING (symbol, snapshot_date) GROUP BY index_name, snapshot_date, factor
