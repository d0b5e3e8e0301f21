SELECT folder, file_name, snapshot_date,
    CASE WHEN snapshot_date IS NULL THEN 'bad_name' WHEN header IS NULL THEN 'unreadable' ELSE 'loaded' END AS status,
    if(status = 'loaded', s.row_count, 0) AS row_count,
    if(status = 'loaded', list_unique([h FOR h IN header IF regexp_full_match(h, '[0-9]+')]), 0)::INT AS factor_count
FROM snapshots AS s WHERE folder IN ('transformed', 'new_transformed')
