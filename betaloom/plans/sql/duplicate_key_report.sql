SELECT symbol, snapshot_date, count(*) AS row_count, count(DISTINCT loaded_at) AS loads,
    count(DISTINCT [beta + 0 FOR beta IN betas]) AS versions,
    (SELECT count(*) FROM holdings_history AS h
     WHERE h.symbol = p.symbol AND h.snapshot_date = p.snapshot_date) AS holdings_rows
FROM stored_panel AS p WHERE symbol IS NOT NULL GROUP BY symbol, snapshot_date HAVING count(*) > 1
