WITH watched AS (
    SELECT symbol, count(*) AS requests FROM ticker_requests GROUP BY symbol ORDER BY requests DESC, symbol LIMIT 10
)
SELECT symbol, requests, company_name, snapshot_date, betas FROM stored_panel JOIN watched USING (symbol)
