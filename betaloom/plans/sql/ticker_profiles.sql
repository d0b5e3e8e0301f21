SELECT symbol, company_name, observations, dates, first_date, last_date FROM stock_extents
