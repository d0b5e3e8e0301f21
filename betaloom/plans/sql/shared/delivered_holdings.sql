-- The kept lines, with their weights as fractions.
SELECT index_name, line_id, snapshot_date, symbol,
    if(max(amount) OVER (PARTITION BY index_name, file_id) > 1, amount / 100, amount) AS weight, file_id, landed_at
FROM holdings_records WHERE reason IS NULL
