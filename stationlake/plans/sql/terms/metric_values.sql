-- One row per reading and metric, with or without a value.
SELECT *, round(value * 1e9)::HUGEINT AS value_n
FROM (
    SELECT location_id, year, month, decade,
           unnest(['tmax_c', 'tmin_c', 'air_frost_days', 'rain_mm', 'sun_hours']) AS metric,
           unnest([tmax_c, tmin_c, air_frost_days, rain_mm, sun_hours]) AS value,
           unnest([tmax_estimated, tmin_estimated, air_frost_estimated, rain_estimated, sun_estimated]) AS estimated
    FROM readings
)
