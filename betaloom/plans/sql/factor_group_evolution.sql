SELECT index_name, snapshot_date, factor_group, avg(beta) AS mean_beta
FROM series JOIN factor_groups USING (factor) GROUP BY ALL
