SELECT index_name, 'series' AS panel, factor, snapshot_date::VARCHAR AS item, beta AS amount
FROM series JOIN series_ranks USING (index_name, factor) WHERE volatility_rank <= 5
UNION ALL
SELECT index_name, 'volatility', factor, volatility_rank::VARCHAR, volatility
FROM series_ranks WHERE volatility_rank <= 10
UNION ALL
SELECT index_name, 'latest', factor, snapshot_date::VARCHAR, beta FROM strong_exposures
UNION ALL
SELECT index_name, 'correlation', factor_a, factor_b::VARCHAR, correlation
FROM series_correlations WHERE worst_rank <= 8
