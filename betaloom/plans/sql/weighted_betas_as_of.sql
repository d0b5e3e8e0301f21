WITH matched AS (
    SELECT index_name, h.snapshot_date, weight, p.snapshot_date AS beta_date,
        generate_subscripts(betas, 1)::INT AS factor, unnest(betas)::DOUBLE AS stock_beta
    FROM holdings_history AS h ASOF JOIN unique_panel AS p ON h.symbol = p.symbol AND h.snapshot_date >= p.snapshot_date
    WHERE h.snapshot_date - p.snapshot_date <= 28
)
SELECT index_name, snapshot_date, factor,
    if(abs(sum(weight)) > 1e-12, sum(weight * coalesce(stock_beta, 0)) / sum(weight), NULL) AS beta,
    count(*) AS matched_rows, count(*) FILTER (beta_date < snapshot_date) AS stale_rows
FROM matched GROUP BY ALL
