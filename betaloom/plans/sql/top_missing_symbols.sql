SELECT index_name, row_number() OVER (PARTITION BY index_name ORDER BY count(*) DESC, symbol)::INT AS place,
    symbol, count(*) AS missing_rows, count(DISTINCT snapshot_date) AS missing_dates
FROM holdings_history ANTI JOIN beta_history USING (symbol, snapshot_date)
GROUP BY index_name, symbol QUALIFY place <= 10
