SELECT file_id, line_id, position, column_name, symbol,
    CASE WHEN field IS NULL THEN 'missing' WHEN beta IS NULL THEN 'text' ELSE 'number' END AS kind, beta
FROM snapshot_cells WHERE position > 2
