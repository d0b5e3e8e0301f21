-- The fields of every non-blank header (null line_id) and line of both kinds of delivery.
WITH texts AS (
    SELECT 'snapshot' AS delivery, file_id, NULL::BIGINT AS line_id, header_text AS text FROM snapshot_files
    UNION ALL SELECT 'snapshot', file_id, line_id, line_text FROM snapshot_lines
    UNION ALL SELECT 'holdings', file_id, NULL, header_text FROM holdings_files
    UNION ALL SELECT 'holdings', file_id, line_id, line_text FROM holdings_lines
), unquoted AS (
    SELECT delivery, file_id, line_id,
        regexp_full_match(text || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') AS closed,
        [if(field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"', ''),
            field)
         FOR field IN regexp_extract_all(text || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1)] AS names
    FROM texts WHERE NOT regexp_full_match(text, ' *')
)
SELECT *, [if(f IN ('', 'NA', 'N/A', '#N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN names] AS fields
FROM unquoted
