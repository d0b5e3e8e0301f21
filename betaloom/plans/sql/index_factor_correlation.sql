SELECT index_name, factor_a, factor_b, observations, correlation FROM series_correlations
