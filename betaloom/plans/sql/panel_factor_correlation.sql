WITH pairs AS (
    SELECT a::INT AS factor_a, b::INT AS factor_b FROM range(1, 89) AS x(a), range(1, 89) AS y(b) WHERE a < b
), complete AS (
    SELECT factor_a, factor_b, betas[factor_a]::DOUBLE AS x, betas[factor_b]::DOUBLE AS y
    FROM stored_panel, pairs WHERE x + y IS NOT NULL
)
SELECT factor_a, factor_b, count(x) AS observations,
    if(stddev_samp(x) >= 1e-9 AND stddev_samp(y) >= 1e-9, corr(x, y), NULL) AS correlation
FROM pairs LEFT JOIN complete USING (factor_a, factor_b) GROUP BY ALL
