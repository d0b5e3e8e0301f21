SELECT index_name, snapshot_date, factor, beta FROM series
