SELECT file_name, status, violations, min_beta, max_beta FROM snapshot_audit WHERE folder = 'new_transformed'
