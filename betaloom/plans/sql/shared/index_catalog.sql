-- The winning entry of each index.
WITH entries AS (
    SELECT *, coalesce(index_name, '') = '' OR coalesce(holdings_folder, '') = '' AS invalid FROM index_configs
)
SELECT * FROM entries AS e
WHERE NOT invalid AND NOT EXISTS (SELECT 1 FROM entries AS o WHERE o.invalid AND o.config_file = e.config_file)
QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY config_file IS NULL, entry_id DESC) = 1
