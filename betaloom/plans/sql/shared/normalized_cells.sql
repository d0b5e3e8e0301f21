-- The cells of the failed raw files on the common scale.
WITH ranked AS (
    SELECT *, count(z) OVER file AS n, min(z) OVER file AS low, max(z) OVER file AS high,
        count(z) OVER (PARTITION BY file_id ORDER BY z) AS c
    FROM raw_scores WHERE status = 'failed' WINDOW file AS (PARTITION BY file_id)
)
SELECT file_id, file_name, line_id, position, column_name,
    (100 * CASE WHEN z IS NULL OR n < 2 THEN NULL WHEN z = low THEN 1 WHEN z = high THEN n ELSE c - 1 END / (n + 1)
        - 50.5) / 34 AS beta
FROM ranked
