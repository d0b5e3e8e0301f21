WITH loaded AS (
    SELECT index_name, file_id, header[symbol_at] AS symbol_column, header[weight_at] AS weight_column,
        count(line_id) - count(reason) AS kept_rows, count(reason) AS dropped_rows,
        coalesce(max(amount) FILTER (reason IS NULL) > 1, false) AS is_percent
    FROM offered_holdings LEFT JOIN holdings_records USING (index_name, file_id) WHERE status = 'loaded' GROUP BY ALL
)
SELECT index_name, file_name, snapshot_date, status, symbol_column, weight_column, kept_rows, dropped_rows, is_percent
FROM offered_holdings LEFT JOIN loaded USING (index_name, file_id)
