SELECT *, has_folder AND has_files AND has_betas AND has_holdings AS ready
FROM (
    SELECT index_name,
        EXISTS (FROM holdings_files WHERE starts_with(folder || '/', holdings_folder || '/')) AS has_folder,
        EXISTS (FROM holdings_files WHERE folder = holdings_folder AND ends_with(file_name, '.csv')) AS has_files,
        EXISTS (FROM beta_history) AS has_betas,
        index_name IN (SELECT index_name FROM holdings_history) AS has_holdings,
        index_name IN (
            SELECT index_name FROM holdings_history JOIN beta_history USING (symbol, snapshot_date)) AS has_series
    FROM index_catalog)
