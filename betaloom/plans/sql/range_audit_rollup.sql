SELECT folder, count(status) AS files, count(*) FILTER (status = 'passed') AS passed_files,
    count(*) FILTER (status = 'failed') AS failed_files, count(*) FILTER (status = 'unreadable') AS unreadable_files,
    coalesce(sum(a.violations), 0)::BIGINT AS violations, min(min_beta) AS min_beta, max(max_beta) AS max_beta,
    first(file_name ORDER BY a.violations DESC, file_name) FILTER (status = 'failed') AS worst_file,
    count(*) FILTER (status != 'passed') = 0 AS all_clear
FROM unnest(['raw', 'transformed', 'new_transformed']) AS f(folder) LEFT JOIN snapshot_audit AS a USING (folder)
GROUP BY folder
