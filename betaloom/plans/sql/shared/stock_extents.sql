-- The extent and the first company name of each symbol.
SELECT symbol, first(company_name ORDER BY snapshot_date, company_name NULLS LAST) AS company_name,
    count(*) AS observations, count(DISTINCT snapshot_date) AS dates,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM beta_history WHERE symbol IS NOT NULL GROUP BY symbol
