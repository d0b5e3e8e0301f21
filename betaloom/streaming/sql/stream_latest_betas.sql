SELECT symbol, snapshot_date, p.company_name, observations, betas
FROM unique_panel AS p JOIN stock_extents USING (symbol) WHERE snapshot_date = last_date
