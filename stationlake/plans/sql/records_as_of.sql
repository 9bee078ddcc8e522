SELECT * EXCLUDE (dropped_at, line_no, raw, billionths), dropped_at
FROM records
WHERE dropped_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY station, year, month ORDER BY dropped_at DESC, line_no DESC) = 1
