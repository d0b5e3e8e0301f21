-- Each CSV file in the folder of an index, with its chosen columns and its status.
WITH offered AS (
    SELECT index_name, f.*, header,
        CASE WHEN starts_with(file_name, index_name || '_Holdings_') THEN try_strptime(
            regexp_extract(file_name[length(index_name) + 11:], '^([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})\.csv$', 1),
            '%m_%d_%Y')::DATE END AS snapshot_date,
        list_position([regexp_matches(lower(name), 'weight|pct') FOR name IN header], true) AS weight_at,
        list_position([regexp_matches(lower(name), 'symbol|ticker') FOR name IN header], true) AS symbol_at
    FROM index_catalog JOIN holdings_files AS f ON folder = holdings_folder
    LEFT JOIN csv_headers AS h ON h.delivery = 'holdings' AND h.file_id = f.file_id
    WHERE ends_with(file_name, '.csv')
)
SELECT *, CASE
    WHEN snapshot_date IS NULL THEN 'bad_name'
    WHEN header IS NULL THEN 'unreadable'
    WHEN weight_at IS NULL THEN 'no_weight_column'
    WHEN symbol_at IS NULL THEN 'no_symbol_column'
    WHEN weight_at = symbol_at OR len([
        i FOR i IN generate_series(1, len(header))
        IF header[i] IN ('Weight', 'Symbol') AND i NOT IN (weight_at, symbol_at)]) > 0 THEN 'ambiguous_columns'
    ELSE 'loaded' END AS status
FROM offered
