SELECT index_a, index_b, members_a, members_b, shared, jaccard FROM overlaps_found
