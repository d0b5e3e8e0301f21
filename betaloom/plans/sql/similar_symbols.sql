SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY s.symbol)::INT AS place,
    r.symbol AS searched, s.symbol
FROM ticker_requests AS r JOIN stock_extents AS s ON contains(s.symbol, r.symbol) OR contains(r.symbol, s.symbol)
WHERE r.symbol NOT IN (SELECT symbol FROM stock_extents)
QUALIFY place <= 10
