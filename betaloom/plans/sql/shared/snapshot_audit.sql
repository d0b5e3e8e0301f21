-- The verdict on every snapshot file.
WITH totals AS (
    SELECT file_id, folder, file_name, header IS NOT NULL AS readable, coalesce(sum(text_cells), 0) AS text_cells,
        coalesce(sum(out_of_range) FILTER (c.text_cells = 0), 0)::BIGINT AS counted,
        min(low) FILTER (c.text_cells = 0) AS min_beta, max(high) FILTER (c.text_cells = 0) AS max_beta
    FROM snapshots LEFT JOIN snapshot_columns AS c USING (file_id) GROUP BY ALL
)
SELECT *, if(readable, counted, NULL) AS violations,
    CASE WHEN NOT readable THEN 'unreadable' WHEN counted > 0 THEN 'failed' ELSE 'passed' END AS status
FROM totals
