-- The pairs of indices whose last members overlap enough, by comparing all that share a symbol.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY index_name) AS size
    FROM (
        SELECT DISTINCT index_name, symbol FROM holdings_history
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY index_name))
)
SELECT a.index_name AS index_a, b.index_name AS index_b, a.size AS members_a, b.size AS members_b,
    count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.symbol = b.symbol AND a.index_name < b.index_name
GROUP BY 1, 2, 3, 4 HAVING shared >= 5 AND jaccard >= 0.5
