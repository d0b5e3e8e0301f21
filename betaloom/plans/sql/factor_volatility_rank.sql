SELECT index_name, factor, volatility, volatility_rank FROM series_ranks
