SELECT * EXCLUDE (dropped_at, line_no, raw, billionths, n_versions), dropped_at FROM current_versions
