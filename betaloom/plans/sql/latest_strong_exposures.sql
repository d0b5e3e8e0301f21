SELECT index_name, factor, snapshot_date, beta, is_negative FROM strong_exposures
