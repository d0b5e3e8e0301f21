WITH checked AS (
    SELECT r.*, CASE WHEN r.index_name NOT IN (SELECT index_name FROM index_catalog) THEN 'unknown_index'
        WHEN r.index_name NOT IN (SELECT index_name FROM series) THEN 'no_series'
        WHEN r.ticker != '' AND NOT EXISTS (FROM beta_history AS b WHERE b.symbol = t.symbol) THEN 'unknown_ticker'
        END AS fault
    FROM report_requests AS r LEFT JOIN ticker_requests AS t USING (request_id)
), stock AS (
    SELECT * FROM reported_cells
    WHERE request_id IN (SELECT request_id FROM checked WHERE fault IS NULL AND ticker != '')
), spans AS (
    SELECT request_id, index_name, factor, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM stock GROUP BY ALL
), answers AS (
    SELECT request_id, 'stock' AS kind, factor::VARCHAR AS item, snapshot_date, beta FROM stock
    UNION ALL
    SELECT request_id, 'index', factor::VARCHAR, snapshot_date, beta
    FROM spans JOIN series USING (index_name, factor) WHERE snapshot_date BETWEEN first_date AND last_date
    UNION ALL
    SELECT request_id, 'group', factor_group, snapshot_date, avg(beta)
    FROM checked JOIN series USING (index_name) JOIN factor_groups USING (factor)
    WHERE fault IS NULL AND coalesce(ticker, '') = '' AND (factors IS NULL OR list_contains(factors, factor))
        AND (start_date IS NULL OR snapshot_date >= start_date) AND (end_date IS NULL OR snapshot_date <= end_date)
    GROUP BY ALL
)
SELECT request_id, coalesce(fault, if(kind IS NULL, 'empty', 'served')) AS status, kind, item, snapshot_date, beta
FROM checked LEFT JOIN answers USING (request_id)
