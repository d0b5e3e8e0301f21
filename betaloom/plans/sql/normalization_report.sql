WITH produced AS (
    SELECT file_id, count(*) AS cells, min(beta) AS min_beta, max(beta) AS max_beta,
        count(*) FILTER (abs(beta) > 1.5) AS violations_after
    FROM normalized_cells WHERE beta IS NOT NULL GROUP BY file_id
)
SELECT file_name,
    CASE WHEN NOT readable THEN 'unreadable' WHEN text_cells > 0 THEN 'not_numeric' WHEN cells IS NULL THEN 'no_values'
        ELSE 'done' END AS status,
    violations AS violations_before, cells, p.min_beta, p.max_beta, violations_after
FROM snapshot_audit AS a LEFT JOIN produced AS p USING (file_id) WHERE folder = 'raw' AND a.status != 'passed'
