SELECT request_id, snapshot_date, factor_group, avg(beta) AS mean_beta
FROM report_requests JOIN series USING (index_name) JOIN factor_groups USING (factor)
WHERE coalesce(ticker, '') = '' AND (factors IS NULL OR list_contains(factors, factor))
    AND (start_date IS NULL OR snapshot_date >= start_date) AND (end_date IS NULL OR snapshot_date <= end_date)
GROUP BY ALL
