SELECT file_name, line_id, position, column_name, z FROM raw_scores
