-- The stored holdings after each delivered index and date is replaced.
SELECT index_name, snapshot_date, symbol, weight, 'kept' AS action
FROM holdings_history ANTI JOIN delivered_holdings USING (index_name, snapshot_date)
UNION ALL
SELECT index_name, snapshot_date, symbol, weight, 'replaced'
FROM delivered_holdings SEMI JOIN holdings_history USING (index_name, snapshot_date)
UNION ALL
SELECT index_name, snapshot_date, symbol, weight, 'inserted'
FROM delivered_holdings ANTI JOIN holdings_history USING (index_name, snapshot_date)
