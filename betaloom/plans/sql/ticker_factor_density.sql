WITH grid AS (
    SELECT symbol, factor, point::INT AS point, min_beta + point * (max_beta - min_beta) / 99 AS x,
        volatility * pow(observations, -0.2) AS h
    FROM stock_factors, range(100) AS p(point) WHERE volatility_rank <= 5 AND volatility >= 1e-9
)
SELECT symbol, factor, point, x AS beta, avg(exp(-0.5 * pow((x - c.beta) / h, 2)) / h / sqrt(2 * pi())) AS density
FROM grid JOIN stored_cells AS c USING (symbol, factor) GROUP BY symbol, factor, point, x
