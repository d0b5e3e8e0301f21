SELECT file_name, line_id, position, column_name, beta FROM normalized_cells
