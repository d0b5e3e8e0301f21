WITH spans AS (
    SELECT request_id, index_name, factor, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM reported_cells GROUP BY ALL
)
SELECT request_id, 'stock' AS kind, factor, snapshot_date, beta FROM reported_cells
UNION ALL
SELECT request_id, 'index', factor, snapshot_date, beta
FROM spans JOIN series USING (index_name, factor) WHERE snapshot_date BETWEEN first_date AND last_date
