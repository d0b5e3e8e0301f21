-- One row per stored row and factor.
SELECT row_id, symbol, snapshot_date, loaded_at, generate_subscripts(betas, 1)::INT AS factor,
    unnest(betas)::DOUBLE AS beta
FROM stored_panel
