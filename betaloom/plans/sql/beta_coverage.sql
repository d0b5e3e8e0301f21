WITH copies AS (SELECT symbol, snapshot_date, count(*) AS n FROM beta_history GROUP BY ALL)
SELECT index_name, count(*) AS holdings_rows, coalesce(sum(n), 0)::BIGINT AS pairs, count(n) AS matched_rows,
    100 * pairs / holdings_rows AS coverage_pct, 100 * matched_rows / holdings_rows AS matched_pct
FROM holdings_history LEFT JOIN copies USING (symbol, snapshot_date) GROUP BY index_name
