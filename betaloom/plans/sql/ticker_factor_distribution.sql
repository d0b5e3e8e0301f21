SELECT symbol, factor, volatility_rank, observations, volatility, mean_beta, min_beta,
    quartiles[1] AS q25, quartiles[2] AS q50, quartiles[3] AS q75, max_beta
FROM stock_factors WHERE volatility_rank <= 5
