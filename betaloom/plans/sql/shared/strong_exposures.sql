-- The first ten strong factors on the last date of each index.
SELECT index_name, factor, snapshot_date, beta, beta < 0 AS is_negative
FROM (SELECT * FROM series QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY index_name))
WHERE abs(beta) - 0.5 > 1e-12
QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY factor) <= 10
