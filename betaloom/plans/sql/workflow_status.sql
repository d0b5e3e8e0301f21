WITH progress AS (
    SELECT index_name,
        EXISTS (FROM holdings_files WHERE starts_with(folder || '/', holdings_folder || '/')) AS has_folder,
        EXISTS (FROM holdings_files WHERE folder = holdings_folder AND ends_with(file_name, '.csv')) AS has_files,
        EXISTS (FROM workflow_files WHERE row_count > 0) AS has_panel,
        (SELECT count(*) FROM delivered_holdings AS h WHERE h.index_name = c.index_name) AS cleaned,
        (SELECT count(DISTINCT snapshot_date) FROM workflow_series AS s WHERE s.index_name = c.index_name) AS dates
    FROM index_catalog AS c
)
SELECT index_name,
    CASE WHEN NOT has_folder THEN 'no_folder' WHEN NOT has_files THEN 'no_files' WHEN NOT has_panel THEN 'no_panel'
        WHEN cleaned = 0 THEN 'no_holdings' WHEN dates = 0 THEN 'no_match' ELSE 'ok' END AS status,
    if(has_panel, cleaned, 0) AS holdings_rows, dates AS series_dates,
    (SELECT count(*) FROM snapshot_audit WHERE folder IN ('raw', 'transformed') AND status != 'passed') AS warnings
FROM progress
