WITH most_volatile AS (
    SELECT symbol, factor AS volatile_factor FROM stored_cells GROUP BY symbol, factor
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(stddev_samp(beta), 12) DESC NULLS LAST, factor) = 1
), chosen AS (
    SELECT request_id, index_name, symbol, if(factors IS NULL, volatile_factor, factors[1]) AS factor
    FROM ticker_requests JOIN most_volatile USING (symbol)
)
SELECT request_id, symbol, factor, snapshot_date, c.beta AS stock_beta, s.beta AS index_beta
FROM chosen JOIN stored_cells AS c USING (symbol, factor) JOIN series AS s USING (index_name, snapshot_date, factor)
