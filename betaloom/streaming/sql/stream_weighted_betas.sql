SELECT index_name, snapshot_date, factor, beta, pairs FROM series
