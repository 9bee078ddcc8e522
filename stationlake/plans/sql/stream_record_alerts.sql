WITH stored AS (
    SELECT name AS station, month, metric, max(value) AS stored_record, count(value) AS n_values,
           max(max([year, month])) OVER (PARTITION BY name) AS latest
    FROM metric_values JOIN locations USING (location_id)
    WHERE month BETWEEN 1 AND 12
    GROUP BY name, month, metric
), reported AS (
    SELECT station, year, month, dropped_at,
           unnest(['tmax_c', 'air_frost_days', 'rain_mm']) AS metric, unnest([tmax_c, air_frost_days, rain_mm]) AS value
    FROM records
)
SELECT station, year, month, metric, max(value) AS highest_value, stored_record, min(dropped_at) AS first_dropped_at
FROM reported JOIN stored USING (station, month, metric)
WHERE [year, month] > latest AND n_values >= 10 AND value > stored_record
GROUP BY station, year, month, metric, stored_record
