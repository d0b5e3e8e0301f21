SELECT index_name, snapshot_date, symbol, weight
FROM holdings_history ANTI JOIN beta_history USING (symbol, snapshot_date)
