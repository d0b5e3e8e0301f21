SELECT index_name, coalesce(nullif(csv_export_file, ''), index_name || '_weekly_factor_betas.csv') AS export_name,
    snapshot_date::VARCHAR AS date_text, list(beta ORDER BY factor) AS betas
FROM series JOIN index_catalog USING (index_name) GROUP BY ALL
