-- The stored panel after the delivered rows are merged in.
WITH winners AS (
    SELECT * FROM delivered_panel WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT symbol, company_name, snapshot_date, 'kept' AS action, betas
FROM stored_panel ANTI JOIN winners USING (symbol, snapshot_date)
UNION ALL
SELECT symbol, company_name, snapshot_date, 'updated', betas
FROM winners SEMI JOIN beta_history USING (symbol, snapshot_date)
UNION ALL
SELECT symbol, company_name, snapshot_date, 'inserted', betas
FROM winners ANTI JOIN beta_history USING (symbol, snapshot_date)
