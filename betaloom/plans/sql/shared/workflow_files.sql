-- The files of the panel after normalisation: each normalised raw file replaces a new file of its name.
WITH normalized AS (
    SELECT * FROM snapshots WHERE file_id IN (SELECT file_id FROM normalized_cells WHERE beta IS NOT NULL)
)
SELECT * FROM panel_files WHERE folder = 'transformed' OR file_name NOT IN (SELECT file_name FROM normalized)
UNION ALL
SELECT * FROM normalized WHERE snapshot_date IS NOT NULL
