SELECT index_name, line_id, file_name, reason, symbol, weight_text FROM holdings_records WHERE reason IS NOT NULL
