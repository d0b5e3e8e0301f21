-- Every snapshot file named *.csv, with a null header if it is unreadable.
SELECT f.*, h.header, h.row_count,
    try_strptime(
        regexp_extract(file_name, '^master_factor_betas_([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})\.csv$', 1), '%m_%d_%Y'
    )::DATE AS snapshot_date
FROM snapshot_files AS f LEFT JOIN csv_headers AS h ON h.delivery = 'snapshot' AND h.file_id = f.file_id
WHERE ends_with(file_name, '.csv')
