-- The last line of the latest file for each station-month.
SELECT *, count(*) OVER (PARTITION BY station, year, month) AS n_versions
FROM records
QUALIFY row_number() OVER (PARTITION BY station, year, month ORDER BY dropped_at DESC, line_no DESC) = 1
