-- The stock's betas in each served ticker report.
SELECT request_id, index_name, factor, snapshot_date, beta
FROM ticker_requests JOIN stored_cells USING (symbol)
WHERE index_name IN (SELECT index_name FROM series)
    AND (start_date IS NULL OR snapshot_date >= start_date) AND (end_date IS NULL OR snapshot_date <= end_date)
    AND if(factors IS NULL, factor <= 6, list_contains([f FOR f IN factors IF f BETWEEN 1 AND 88][:6], factor))
