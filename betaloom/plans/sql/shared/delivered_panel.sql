-- One row per line of the accepted files.
WITH lines AS (
    SELECT file_id, line_id, symbol, list(field ORDER BY position) AS fields,
        list(if(isfinite(try_cast(beta AS FLOAT)), try_cast(beta AS FLOAT), NULL) ORDER BY position) AS numbers
    FROM snapshot_cells GROUP BY ALL
)
SELECT line_id, if(folder = 'transformed', 'existing', 'new') AS origin, symbol,
    fields[list_position(header, 'Company Name')] AS company_name, snapshot_date,
    [numbers[list_position(header, factor::VARCHAR)] FOR factor IN generate_series(1, 88)] AS betas, landed_at
FROM lines JOIN panel_files USING (file_id)
