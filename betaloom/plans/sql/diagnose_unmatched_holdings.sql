WITH known AS (
    SELECT DISTINCT symbol, snapshot_date, upper(replace(trim(symbol, ' ' || chr(9) || chr(160)), 'ß', 'ss')) AS plain
    FROM beta_history
), missed AS (
    SELECT index_name, snapshot_date, symbol, sum(abs(weight)) AS gross_weight,
        upper(replace(trim(symbol, ' ' || chr(9) || chr(160)), 'ß', 'ss')) AS plain
    FROM holdings_history ANTI JOIN known USING (symbol, snapshot_date) GROUP BY ALL
), traced AS (
    SELECT *, snapshot_date IN (SELECT snapshot_date FROM known) AS has_snapshot,
        (SELECT min(symbol) FROM known AS k WHERE k.snapshot_date = m.snapshot_date AND k.plain = m.plain) AS meant,
        (SELECT max(snapshot_date) FROM known AS k WHERE k.symbol = m.symbol AND k.snapshot_date < m.snapshot_date)
            AS previous_date,
        (SELECT min(snapshot_date) FROM known AS k WHERE k.symbol = m.symbol AND k.snapshot_date > m.snapshot_date)
            AS next_date
    FROM missed AS m
)
SELECT index_name, snapshot_date, symbol, gross_weight,
    CASE WHEN NOT has_snapshot THEN 'no_snapshot' WHEN meant IS NOT NULL THEN 'spelling'
        WHEN previous_date IS NULL AND next_date IS NULL THEN 'unknown'
        WHEN previous_date IS NULL THEN 'not_yet_covered'
        WHEN next_date IS NULL THEN 'no_longer_covered' ELSE 'gap' END AS cause,
    meant AS suggested_symbol, previous_date, next_date
FROM traced
