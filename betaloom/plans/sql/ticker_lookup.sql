WITH strongest AS (SELECT symbol, list(factor ORDER BY place) AS best FROM stock_factors WHERE place <= 5 GROUP BY 1)
SELECT request_id, symbol, e.observations IS NOT NULL AS found, company_name,
    coalesce(e.observations, 0) AS observations, first_date, last_date, coalesce(best, []) AS top_factors
FROM ticker_requests LEFT JOIN stock_extents AS e USING (symbol) LEFT JOIN strongest USING (symbol)
