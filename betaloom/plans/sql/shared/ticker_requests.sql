-- The requests with a ticker. DuckDB maps single characters to upper case, so the sharp s is spelt out first.
SELECT *, upper(replace(ticker, 'ß', 'ss')) AS symbol FROM report_requests WHERE ticker IS NOT NULL
