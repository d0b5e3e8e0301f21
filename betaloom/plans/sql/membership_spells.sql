WITH calendar AS (
    SELECT index_name, snapshot_date, lag(snapshot_date) OVER dates AS previous_date,
        lead(snapshot_date) OVER dates AS next_date
    FROM holdings_history GROUP BY index_name, snapshot_date
    WINDOW dates AS (PARTITION BY index_name ORDER BY snapshot_date)
), entries AS (
    SELECT *, previous_date IS DISTINCT FROM lag(snapshot_date) OVER history AS rejoined
    FROM (SELECT DISTINCT index_name, snapshot_date, symbol FROM holdings_history)
    JOIN calendar USING (index_name, snapshot_date)
    WINDOW history AS (PARTITION BY index_name, symbol ORDER BY snapshot_date)
)
SELECT index_name, symbol, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS dates,
    last(next_date ORDER BY snapshot_date) AS exit_date
FROM (SELECT *, sum(rejoined::INT) OVER (PARTITION BY index_name, symbol ORDER BY snapshot_date) AS spell FROM entries)
GROUP BY index_name, symbol, spell
