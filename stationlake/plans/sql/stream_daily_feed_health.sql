SELECT make_timestamp(epoch_us(dropped_at))::DATE AS day,
       count(*) AS n_files, count(DISTINCT station) AS n_stations,
       sum(n_data)::BIGINT AS n_records, sum(n_other)::BIGINT AS n_skipped,
       count(*) FILTER (n_data = 0) AS n_empty_files
FROM (
    SELECT station, dropped_at, count(*) FILTER (is_data) AS n_data, count(*) FILTER (NOT is_data) AS n_other
    FROM split_lines
    GROUP BY station, dropped_at
)
GROUP BY 1
