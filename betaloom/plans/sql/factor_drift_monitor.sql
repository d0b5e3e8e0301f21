WITH calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM unique_panel) QUALIFY previous_date IS NOT NULL
), cells AS (
    SELECT * FROM (
        SELECT symbol, snapshot_date AS day, generate_subscripts(betas, 1)::INT AS factor, unnest(betas) AS beta
        FROM unique_panel)
    WHERE beta IS NOT NULL
), gaps AS (
    SELECT snapshot_date, factor, count(now) AS observations, max(gap) AS distribution_gap
    FROM (
        SELECT *, abs(count(now) OVER (dates ORDER BY beta) / nullif(count(now) OVER dates, 0)
            - count(earlier) OVER (dates ORDER BY beta) / nullif(count(earlier) OVER dates, 0)) AS gap
        FROM (
            SELECT *, if(day = snapshot_date, 1, NULL) AS now, if(day = previous_date, 1, NULL) AS earlier
            FROM calendar JOIN cells ON day IN (snapshot_date, previous_date))
        WINDOW dates AS (PARTITION BY snapshot_date, factor))
    GROUP BY ALL
), orderings AS (
    SELECT snapshot_date, factor, count(*) AS common_symbols,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_correlation
    FROM (
        SELECT snapshot_date, a.factor,
            rank() OVER (dates ORDER BY a.beta) + count(*) OVER (dates ORDER BY a.beta) AS x,
            rank() OVER (dates ORDER BY b.beta) + count(*) OVER (dates ORDER BY b.beta) AS y
        FROM calendar JOIN cells AS a ON a.day = snapshot_date
        JOIN cells AS b ON b.day = previous_date AND b.symbol = a.symbol AND b.factor = a.factor
        WINDOW dates AS (PARTITION BY snapshot_date, a.factor))
    GROUP BY ALL
)
SELECT snapshot_date, factor, previous_date, coalesce(observations, 0) AS observations, distribution_gap,
    coalesce(common_symbols, 0) AS common_symbols, rank_correlation
FROM (SELECT *, unnest(generate_series(1, 88))::INT AS factor FROM calendar)
LEFT JOIN gaps USING (snapshot_date, factor) LEFT JOIN orderings USING (snapshot_date, factor)
