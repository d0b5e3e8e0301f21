SELECT * FROM (
    SELECT request_id, index_name, ticker, index_name IN (SELECT index_name FROM series) AS known_index,
        symbol IN (SELECT symbol FROM stock_extents) AS known_ticker
    FROM ticker_requests)
WHERE NOT (known_index AND known_ticker)
