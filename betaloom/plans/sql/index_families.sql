WITH RECURSIVE reached(index_name, other) AS (
    SELECT DISTINCT index_name, index_name FROM holdings_history
    UNION
    SELECT index_name, if(other = index_a, index_b, index_a)
    FROM reached JOIN overlaps_found ON other IN (index_a, index_b)
)
SELECT index_name, min(other) AS family, count(*) AS family_size FROM reached GROUP BY index_name
