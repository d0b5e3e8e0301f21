-- The exposures after all files have landed: raw ones normalised, snapshots merged, the newest holdings in place.
WITH from_raw AS (
    SELECT line_id, file_id, list(beta::FLOAT ORDER BY position) AS numbers FROM normalized_cells
    WHERE file_id IN (SELECT file_id FROM normalized_cells WHERE beta IS NOT NULL) GROUP BY ALL
), leading_cells AS (
    SELECT line_id, symbol, list(try_cast(beta AS FLOAT) ORDER BY position) AS numbers
    FROM snapshot_cells WHERE position <= 2 GROUP BY ALL
), arrived AS (
    SELECT line_id, symbol, snapshot_date, landed_at, betas FROM delivered_panel
    UNION ALL
    SELECT line_id, symbol, snapshot_date, landed_at,
        [(l.numbers || r.numbers)[list_position(header, factor::VARCHAR)] FOR factor IN generate_series(1, 88)]
    FROM from_raw AS r JOIN leading_cells AS l USING (line_id) JOIN snapshots USING (file_id)
), winners AS (
    SELECT symbol, snapshot_date, betas FROM arrived
    QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY landed_at DESC, line_id DESC) = 1
), cells AS (
    SELECT symbol, snapshot_date, generate_subscripts(betas, 1)::INT AS factor, unnest(betas)::DOUBLE AS beta
    FROM (
        SELECT symbol, snapshot_date, betas FROM stored_panel ANTI JOIN winners USING (symbol, snapshot_date)
        UNION ALL SELECT * FROM winners)
), newest AS (
    SELECT index_name, snapshot_date, symbol, weight FROM delivered_holdings
    QUALIFY rank() OVER (PARTITION BY index_name, snapshot_date ORDER BY landed_at DESC, file_id DESC) = 1
), held AS (
    SELECT index_name, snapshot_date, symbol, weight
    FROM holdings_history ANTI JOIN newest USING (index_name, snapshot_date)
    UNION ALL SELECT * FROM newest
)
SELECT index_name, snapshot_date, factor,
    if(abs(sum(weight)) > 1e-12, sum(weight * coalesce(beta, 0)) / sum(weight), NULL) AS beta, count(*) AS pairs
FROM held JOIN cells USING (symbol, snapshot_date) GROUP BY ALL
