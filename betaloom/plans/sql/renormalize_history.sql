WITH scales AS (
    SELECT snapshot_date, factor, avg(beta) AS mean, stddev_samp(beta) AS std, count(DISTINCT beta) AS kinds
    FROM stored_cells GROUP BY ALL
), scores AS (
    SELECT *, if(kinds = 1, 0, (beta - mean) / std) AS z FROM stored_cells JOIN scales USING (snapshot_date, factor)
), ranked AS (
    SELECT *, count(z) OVER week AS n, min(z) OVER week AS low, max(z) OVER week AS high,
        count(z) OVER (PARTITION BY snapshot_date ORDER BY z) AS c
    FROM scores WINDOW week AS (PARTITION BY snapshot_date)
)
SELECT symbol, snapshot_date, list(
    (100 * CASE WHEN z IS NULL OR n < 2 THEN NULL WHEN z = low THEN 1 WHEN z = high THEN n ELSE c - 1 END / (n + 1)
        - 50.5) / 34 ORDER BY factor) AS betas
FROM ranked GROUP BY row_id, symbol, snapshot_date
