-- The z-scores of the raw files that hold only numbers.
SELECT file_id, a.file_name, a.status, line_id, position, column_name,
    CASE WHEN low = high THEN 0 ELSE (beta - mean) / std END AS z
FROM snapshot_cells JOIN snapshot_columns USING (file_id, position) JOIN snapshot_audit AS a USING (file_id)
WHERE a.folder = 'raw' AND a.text_cells = 0
