WITH first_provisional AS (
    SELECT * FROM records
    WHERE is_provisional
    QUALIFY row_number() OVER (PARTITION BY station, year, month ORDER BY dropped_at, line_no) = 1
), changes AS (
    SELECT unnest(['tmax_c', 'tmin_c', 'air_frost_days', 'rain_mm', 'sun_hours']) AS metric,
           unnest(c.raw.numbers) - unnest(p.raw.numbers) AS change
    FROM current_versions c JOIN first_provisional p USING (station, year, month)
    WHERE NOT c.is_provisional
)
SELECT metric, count(*) AS n_pairs, count(*) FILTER (change <> 0) AS n_changed,
       avg(change) AS mean_change, avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM changes
WHERE change IS NOT NULL
GROUP BY metric
