WITH records AS (
    SELECT file_name, line_id, list(beta ORDER BY position) AS betas
    FROM normalized_cells WHERE file_id IN (SELECT file_id FROM normalized_cells WHERE beta IS NOT NULL) GROUP BY ALL
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_number,
    fields[1] AS first_field, fields[2] AS second_field, betas
FROM records JOIN csv_records USING (line_id) WHERE delivery = 'snapshot'
