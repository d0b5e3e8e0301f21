SELECT index_name, line_id, snapshot_date, symbol, weight FROM delivered_holdings
QUALIFY rank() OVER (PARTITION BY index_name, snapshot_date ORDER BY landed_at DESC, file_id DESC) = 1
