SELECT station, silent_from, resumed_at, (length // 86400000000)::INT AS n_days
FROM (
    SELECT station, dropped_at AS silent_from,
           lead(dropped_at) OVER (PARTITION BY station ORDER BY dropped_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(dropped_at) FROM station_lines))) - epoch_us(dropped_at) AS length
    FROM (SELECT DISTINCT station, dropped_at FROM records)
)
WHERE length > 62 * 86400000000
