-- The lines of the loaded holdings files, with the reason for which any is dropped.
WITH picked AS (
    SELECT index_name, f.file_id, file_name, landed_at, snapshot_date, line_id, fields[symbol_at] AS symbol,
        fields[weight_at] AS weight_text, replace(fields[weight_at], '%', '') AS digits
    FROM offered_holdings AS f
    JOIN csv_records AS r ON r.delivery = 'holdings' AND r.file_id = f.file_id AND line_id IS NOT NULL
    WHERE status = 'loaded'
)
SELECT *, try_cast(digits AS DOUBLE) AS amount, CASE
    WHEN symbol IS NULL THEN 'missing_symbol'
    WHEN weight_text IS NULL THEN 'missing_weight'
    WHEN NOT regexp_full_match(digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        OR NOT coalesce(isfinite(try_cast(digits AS DOUBLE)), false) THEN 'bad_weight' END AS reason
FROM picked
