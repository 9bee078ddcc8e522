WITH both_sides AS (
    SELECT 'files' AS side, * FROM current_versions
    UNION ALL BY NAME
    SELECT 'store' AS side, * FROM stored_months
), cells AS (
    SELECT side, station, year, month, dropped_at,
           unnest(['tmax_c', 'tmin_c', 'air_frost_days', 'rain_mm', 'sun_hours']) AS metric,
           unnest([tmax_c, tmin_c, air_frost_days, rain_mm, sun_hours]) AS value,
           unnest([tmax_estimated, tmin_estimated, air_frost_estimated, rain_estimated, sun_estimated]) AS estimated
    FROM both_sides
)
SELECT station, year, month, metric, s.value AS stored_value, s.estimated AS stored_estimated,
       f.value AS file_value, f.estimated AS file_estimated, f.dropped_at
FROM (FROM cells WHERE side = 'files') f
JOIN (FROM cells WHERE side = 'store') s USING (station, year, month, metric)
WHERE f.value IS DISTINCT FROM s.value OR f.estimated <> s.estimated
