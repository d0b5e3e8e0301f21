WITH factors AS (
    SELECT DISTINCT factor FROM panel_files, unnest(header) AS h(factor) WHERE regexp_full_match(factor, '[0-9]+')
), cells AS (
    SELECT line_id, column_name AS factor, try_cast(beta AS FLOAT) AS beta
    FROM snapshot_cells JOIN panel_files USING (file_id) WHERE position = list_position(header, column_name)
), lines AS (
    SELECT line_id, symbol, snapshot_date, factor FROM delivered_panel, factors
), actions AS (
    SELECT index_name, CASE WHEN config_file IS NULL THEN 'kept'
        WHEN index_name IN (SELECT index_name FROM index_configs WHERE config_file IS NULL AND holdings_folder != '')
            THEN 'redefined' ELSE 'added' END AS action
    FROM index_catalog
)
SELECT index_name, snapshot_date, l.factor,
    if(abs(sum(weight)) > 1e-12, sum(weight * if(isfinite(beta), beta, 0)) / sum(weight), NULL) AS beta, action
FROM lines AS l JOIN delivered_holdings USING (symbol, snapshot_date) JOIN actions USING (index_name)
LEFT JOIN cells AS c ON c.line_id = l.line_id AND c.factor = l.factor
GROUP BY ALL
