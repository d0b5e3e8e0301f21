WITH factors AS (
    SELECT factor::VARCHAR AS factor FROM generate_series(1, 88) AS standard(factor)
    UNION SELECT factor FROM panel_files, unnest(header) AS h(factor) WHERE regexp_full_match(factor, '[0-9]+')
), winners AS (
    SELECT line_id, symbol, snapshot_date FROM delivered_panel WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY landed_at DESC, line_id DESC) = 1
), delivered AS (
    SELECT line_id, column_name AS factor, try_cast(beta AS FLOAT) AS beta
    FROM snapshot_cells JOIN panel_files USING (file_id) WHERE position = list_position(header, column_name)
), cells AS (
    SELECT symbol, snapshot_date, factor,
        if(regexp_full_match(factor, '[1-9][0-9]?'), betas[try_cast(factor AS INT)], NULL)::DOUBLE AS beta
    FROM stored_panel ANTI JOIN winners USING (symbol, snapshot_date), factors
    UNION ALL
    SELECT symbol, snapshot_date, factor, if(isfinite(beta), beta, NULL)
    FROM (FROM winners, factors) LEFT JOIN delivered USING (line_id, factor)
), scoped AS (
    SELECT 'panel' AS scope, '' AS name, factor, beta FROM cells
    UNION ALL SELECT 'panel', '', factor, NULL FROM factors
    UNION ALL SELECT 'stock', symbol, factor, beta FROM cells WHERE symbol IS NOT NULL
    UNION ALL
    SELECT 'index', index_name, factor,
        if(abs(sum(weight)) > 1e-12, sum(weight * coalesce(beta, 0)) / sum(weight), NULL)
    FROM merged_holdings JOIN cells USING (symbol, snapshot_date) GROUP BY index_name, snapshot_date, factor
)
SELECT scope, name, factor, count(beta) AS observations, avg(beta) AS mean_beta, stddev_samp(beta) AS std_beta,
    min(beta) AS min_beta, max(beta) AS max_beta
FROM scoped GROUP BY ALL
