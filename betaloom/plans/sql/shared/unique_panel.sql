-- The newest row of each symbol and date.
SELECT symbol, snapshot_date, company_name, betas FROM stored_panel WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, snapshot_date
    ORDER BY loaded_at DESC, [coalesce(beta, 'inf') FOR beta IN betas], company_name NULLS LAST) = 1
