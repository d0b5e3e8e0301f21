SELECT index_name, snapshot_date, sum(abs(weight)) AS gross_weight, sum(if(matched, abs(weight), 0)) AS matched_weight,
    matched_weight / nullif(gross_weight, 0) AS matched_share
FROM holdings_history
LEFT JOIN (SELECT DISTINCT symbol, snapshot_date, true AS matched FROM beta_history) USING (symbol, snapshot_date)
GROUP BY index_name, snapshot_date
