-- The exposures that the whole workflow stores.
WITH factors AS (
    SELECT DISTINCT factor FROM workflow_files, unnest(header) AS h(factor) WHERE regexp_full_match(factor, '[0-9]+')
), cells AS (
    SELECT c.line_id, symbol, snapshot_date, c.column_name AS factor,
        try_cast(if(n.line_id IS NULL, c.beta, n.beta) AS FLOAT) AS beta
    FROM snapshot_cells AS c JOIN workflow_files USING (file_id)
    LEFT JOIN normalized_cells AS n ON n.line_id = c.line_id AND n.position = c.position
    WHERE c.position = list_position(header, c.column_name)
), lines AS (
    SELECT * FROM (SELECT DISTINCT line_id, symbol, snapshot_date FROM cells), factors
)
SELECT index_name, l.snapshot_date, l.factor,
    if(abs(sum(weight)) > 1e-12, sum(weight * if(isfinite(beta), beta, 0)) / sum(weight), NULL) AS beta,
    count(*) AS pairs
FROM lines AS l JOIN delivered_holdings USING (symbol, snapshot_date)
LEFT JOIN cells AS c ON c.line_id = l.line_id AND c.factor = l.factor
GROUP BY ALL
