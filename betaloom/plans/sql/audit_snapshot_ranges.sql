SELECT folder, file_name, status, violations, min_beta, max_beta
FROM snapshot_audit WHERE folder IN ('raw', 'transformed')
