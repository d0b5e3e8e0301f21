SELECT index_name, snapshot_date, symbol, weight, action FROM merged_holdings
