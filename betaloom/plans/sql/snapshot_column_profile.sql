WITH named AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name FROM snapshots
)
SELECT file_id, position, column_name, regexp_full_match(column_name, '[0-9]+') AS is_factor,
    coalesce(c.text_cells, 0) = 0 AS is_numeric, coalesce(c.number_cells, 0) AS number_cells,
    coalesce(cells - c.number_cells - c.text_cells, 0) AS missing_cells, coalesce(c.text_cells, 0) AS text_cells,
    coalesce(out_of_range, 0) AS out_of_range
FROM named LEFT JOIN snapshot_columns AS c USING (file_id, position) WHERE position > 2
