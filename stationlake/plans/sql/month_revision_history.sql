WITH per_file AS (
    SELECT * FROM records
    QUALIFY line_no = max(line_no) OVER (PARTITION BY station, year, month, dropped_at)
), changes AS (
    SELECT * FROM per_file
    WINDOW files AS (PARTITION BY station, year, month ORDER BY dropped_at)
    QUALIFY raw.numbers IS DISTINCT FROM lag(raw.numbers) OVER files
         OR is_provisional IS DISTINCT FROM lag(is_provisional) OVER files
)
SELECT station, year, month, (row_number() OVER files)::INT AS version,
       dropped_at AS valid_from, lead(dropped_at) OVER files AS valid_to,
       tmax_c, tmin_c, air_frost_days, rain_mm, sun_hours, is_provisional
FROM changes
WINDOW files AS (PARTITION BY station, year, month ORDER BY dropped_at)
