SELECT * EXCLUDE (dropped_at, line_no, raw, billionths, n_versions), dropped_at, n_versions FROM current_versions
