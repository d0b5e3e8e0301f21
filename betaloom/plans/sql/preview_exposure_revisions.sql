WITH cells AS (
    SELECT symbol, snapshot_date, generate_subscripts(betas, 1)::INT AS factor, unnest(betas)::DOUBLE AS stock_beta
    FROM merged_panel
), later AS (
    SELECT index_name, snapshot_date, factor, count(*) AS pairs,
        if(abs(sum(weight)) > 1e-12, sum(weight * coalesce(stock_beta, 0)) / sum(weight), NULL) AS beta
    FROM merged_holdings JOIN cells USING (symbol, snapshot_date) GROUP BY index_name, snapshot_date, factor
), revisions AS (
    SELECT index_name, snapshot_date,
        CASE WHEN count(s.pairs) = 0 THEN 'added' WHEN count(l.pairs) = 0 THEN 'withdrawn' ELSE 'revised' END AS change,
        count(*) FILTER (abs(l.beta - s.beta) > 1e-9 OR (l.beta IS NULL) != (s.beta IS NULL)) AS changed_factors,
        max(abs(l.beta - s.beta)) AS largest_change
    FROM series AS s FULL JOIN later AS l USING (index_name, snapshot_date, factor) GROUP BY ALL
), members AS (
    SELECT index_name, snapshot_date, symbol,
        list(weight ORDER BY weight) FILTER (is_later) IS DISTINCT FROM list(weight ORDER BY weight) FILTER (NOT is_later)
            AS reweighted
    FROM (
        SELECT index_name, snapshot_date, symbol, weight, false AS is_later FROM holdings_history
        UNION ALL SELECT index_name, snapshot_date, symbol, weight, true FROM merged_holdings
    ) GROUP BY ALL
), stocks AS (
    SELECT snapshot_date, symbol,
        list(betas ORDER BY betas) FILTER (is_later) IS DISTINCT FROM list(betas ORDER BY betas) FILTER (NOT is_later)
            AS restated
    FROM (
        SELECT snapshot_date, symbol, betas, false AS is_later FROM stored_panel
        UNION ALL SELECT snapshot_date, symbol, betas, true FROM merged_panel
    ) GROUP BY ALL
)
SELECT index_name, snapshot_date, change, changed_factors, largest_change,
    count(*) FILTER (reweighted) AS reweighted_members, count(*) FILTER (restated) AS restated_members
FROM revisions JOIN members USING (index_name, snapshot_date) LEFT JOIN stocks USING (snapshot_date, symbol)
WHERE change != 'revised' OR changed_factors > 0 GROUP BY ALL
