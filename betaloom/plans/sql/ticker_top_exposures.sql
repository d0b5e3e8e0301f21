SELECT symbol, place, factor, abs(mean_beta) AS exposure, mean_beta FROM stock_factors WHERE place <= 5
