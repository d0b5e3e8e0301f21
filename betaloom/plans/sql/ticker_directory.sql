SELECT row_number() OVER (ORDER BY observations DESC, symbol)::INT AS place, symbol, company_name, observations,
    count(*) OVER () AS total_symbols
FROM stock_extents QUALIFY place <= 20
