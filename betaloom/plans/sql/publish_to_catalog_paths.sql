WITH outputs AS (
    SELECT *, len([part FOR part IN string_split(path, '/')
        IF part IN ('', '.', '..') OR strlen(part) > 255 OR regexp_matches(part, '\p{Cc}')]) > 0 AS is_bad
    FROM (
        SELECT index_name, 'holdings' AS output, 'data_warehouse/' || holdings_consolidated_file AS path
        FROM index_catalog
        UNION ALL SELECT index_name, 'series', 'data_marts/' || weighted_betas_file FROM index_catalog)
), figures AS (
    SELECT index_name, 'holdings' AS output, count(*) AS row_count, min(snapshot_date) AS first_date,
        max(snapshot_date) AS last_date, sum(abs(weight)) AS abs_total
    FROM holdings_history GROUP BY ALL
    UNION ALL
    SELECT index_name, 'series', count(DISTINCT snapshot_date), min(snapshot_date), max(snapshot_date),
        coalesce(sum(abs(beta)), 0)
    FROM series GROUP BY ALL
), judged AS (
    SELECT index_name, output, path, CASE WHEN path IS NULL THEN 'no_path' WHEN is_bad THEN 'bad_path'
        WHEN EXISTS (
            FROM outputs AS other
            WHERE other.index_name != own.index_name AND NOT other.is_bad
                AND starts_with(own.path || '/', other.path || '/')
        ) THEN 'shared_path' WHEN row_count IS NULL THEN 'no_rows' ELSE 'written' END AS status
    FROM outputs AS own LEFT JOIN figures USING (index_name, output)
)
SELECT j.*, row_count, first_date, last_date, abs_total
FROM judged AS j LEFT JOIN figures AS f ON f.index_name = j.index_name AND f.output = j.output AND status = 'written'
