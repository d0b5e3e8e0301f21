SELECT symbol, company_name, snapshot_date, action, betas FROM merged_panel
