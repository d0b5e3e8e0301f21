SELECT line_id, origin, symbol, company_name, snapshot_date, betas FROM delivered_panel
