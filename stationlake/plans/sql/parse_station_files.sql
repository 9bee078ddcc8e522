SELECT * EXCLUDE (raw, billionths) FROM records
