WITH calendar AS (
    SELECT index_name, snapshot_date, sum(weight) AS total,
        lag(snapshot_date) OVER dates AS previous_date, lead(snapshot_date) OVER dates AS next_date
    FROM holdings_history GROUP BY index_name, snapshot_date HAVING abs(sum(weight)) > 1e-12
    WINDOW dates AS (PARTITION BY index_name ORDER BY snapshot_date)
), shares AS (
    SELECT index_name, snapshot_date, next_date, symbol, sum(weight / total) AS share
    FROM holdings_history JOIN calendar USING (index_name, snapshot_date) GROUP BY ALL
), earlier AS (
    SELECT index_name, next_date AS snapshot_date, symbol, share AS old_share FROM shares
)
SELECT index_name, snapshot_date, previous_date, sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 AS turnover,
    count(*) - count(old_share) AS entered, count(*) - count(share) AS exited
FROM shares FULL JOIN earlier USING (index_name, snapshot_date, symbol) JOIN calendar USING (index_name, snapshot_date)
WHERE previous_date IS NOT NULL GROUP BY ALL
