SELECT symbol, snapshot_date, company_name, betas FROM unique_panel
