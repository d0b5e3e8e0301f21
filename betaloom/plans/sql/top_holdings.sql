SELECT index_name,
    row_number() OVER (PARTITION BY index_name ORDER BY round(avg(weight), 12) DESC, symbol)::INT AS place,
    symbol, avg(weight) AS mean_weight, 100 * avg(weight) AS mean_pct
FROM holdings_history GROUP BY index_name, symbol QUALIFY place <= 10
