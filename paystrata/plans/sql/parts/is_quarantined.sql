(positive_missed AND NOT is_positive OR range_missed AND NOT is_in_range)
