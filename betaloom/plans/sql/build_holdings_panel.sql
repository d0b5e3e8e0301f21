SELECT index_name, line_id, snapshot_date, symbol, weight FROM delivered_holdings
