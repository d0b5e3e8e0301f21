WITH steps AS (
    SELECT factor, beta AS lo, lead(beta) OVER rising AS hi, sum(count(*)) OVER rising AS c,
        sum(count(*)) OVER (PARTITION BY factor) AS n, row_number() OVER rising AS step
    FROM stored_cells WHERE beta IS NOT NULL GROUP BY factor, beta WINDOW rising AS (PARTITION BY factor ORDER BY beta)
), lookups AS (
    SELECT line_id, generate_subscripts(betas, 1)::INT AS factor, unnest(betas)::DOUBLE AS x FROM delivered_panel
)
SELECT line_id, l.factor, x::FLOAT AS beta,
    CASE WHEN n < 2 THEN NULL WHEN x = lo AND step = 1 THEN 1 WHEN x = lo AND hi IS NULL THEN n
        ELSE c - 1 + (x - lo) / (hi - lo) END / (n + 1) AS percentile
FROM lookups AS l ASOF LEFT JOIN steps AS s ON l.factor = s.factor AND x >= lo
WHERE x IS NOT NULL
