-- Every cell of the readable snapshots, those of the first two columns too.
WITH cells AS (
    SELECT s.file_id, folder, file_name, line_id, position::INT AS position, header[position] AS column_name,
        fields[position] AS field, fields[list_position(header, 'Symbol')] AS symbol
    FROM snapshots AS s
    JOIN csv_records AS r ON r.delivery = 'snapshot' AND r.file_id = s.file_id AND line_id IS NOT NULL,
        unnest(generate_series(1, len(header))) AS p(position)
)
SELECT *,
    CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS beta
FROM cells
