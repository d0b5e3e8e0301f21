WITH cells AS (
    SELECT symbol, snapshot_date, action, unnest(m.betas)::DOUBLE AS new_beta, unnest(u.betas)::DOUBLE AS old_beta
    FROM merged_panel AS m LEFT JOIN unique_panel AS u USING (symbol, snapshot_date) WHERE action != 'kept'
), stocks AS (
    SELECT symbol, snapshot_date, action, max(abs(new_beta - old_beta)) AS change,
        count(*) FILTER (action = 'updated' AND new_beta IS DISTINCT FROM old_beta) AS changed
    FROM cells GROUP BY ALL
)
SELECT snapshot_date, count(*) FILTER (action = 'inserted') AS new_symbols,
    count(*) FILTER (action = 'updated' AND changed = 0) AS unchanged_symbols,
    count(*) FILTER (changed > 0) AS restated_symbols, sum(changed)::BIGINT AS changed_cells,
    max(change) AS largest_change
FROM stocks GROUP BY snapshot_date
