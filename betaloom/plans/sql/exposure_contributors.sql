WITH latest AS (
    SELECT index_name, snapshot_date, factor, total_weight FROM series WHERE beta IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY index_name)
), contributions AS (
    SELECT index_name, factor, snapshot_date, symbol, sum(weight * coalesce(beta, 0) / total_weight) AS contribution
    FROM latest JOIN holdings_history USING (index_name, snapshot_date)
    JOIN stored_cells USING (symbol, snapshot_date, factor) GROUP BY ALL
)
SELECT index_name, factor,
    row_number() OVER (
        PARTITION BY index_name, factor ORDER BY round(abs(contribution), 12) DESC, symbol)::INT AS place,
    snapshot_date, symbol, contribution
FROM contributions QUALIFY place <= 5
