SELECT index_name, factor, snapshot_date, volatility_rank, beta
FROM series JOIN series_ranks USING (index_name, factor) WHERE volatility_rank <= 10
