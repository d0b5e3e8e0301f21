-- The stored betas as lists, with null for every missing one.
SELECT row_number() OVER () AS row_id, symbol, company_name, snapshot_date, loaded_at,
    [if(isfinite(beta), beta, NULL) FOR beta IN raw] AS betas
FROM (SELECT *, list_value(*COLUMNS('^f[0-9]+$')) AS raw FROM beta_history)
