SELECT index_name, entry_id, config_file IS NOT NULL AS is_custom, display_name, holdings_folder, csv_export_file,
    'raw_data/' || holdings_folder AS holdings_path,
    'data_warehouse/' || holdings_consolidated_file AS holdings_table_path,
    'data_marts/' || weighted_betas_file AS series_path, 'data_marts/' || csv_export_file AS export_path
FROM index_catalog
