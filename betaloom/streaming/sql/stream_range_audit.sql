SELECT folder, file_name, status, violations, min_beta, max_beta
FROM snapshot_audit
WHERE folder IN ('raw', 'transformed', 'new_transformed')
    AND file_id IN (SELECT file_id FROM snapshot_lines WHERE NOT regexp_full_match(line_text, ' *'))
