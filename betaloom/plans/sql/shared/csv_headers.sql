-- The header and the number of lines of every readable file.
SELECT h.delivery, h.file_id, h.names AS header, count(l.line_id) AS row_count
FROM csv_records AS h
LEFT JOIN csv_records AS l ON l.delivery = h.delivery AND l.file_id = h.file_id AND l.line_id IS NOT NULL
WHERE h.line_id IS NULL AND h.closed
GROUP BY ALL
HAVING coalesce(bool_and(l.closed AND len(l.fields) <= len(h.names)), true)
