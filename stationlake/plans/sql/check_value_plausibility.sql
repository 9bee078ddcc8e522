SELECT * FROM (
    SELECT observation_id,
           unnest([if(tmin_c > tmax_c, 'tmin_above_tmax', NULL),
                   if(air_frost_days < 0 OR air_frost_days > n_days, 'frost_days', NULL),
                   if(rain_mm < 0, 'negative_rain', NULL),
                   if(sun_hours < 0 OR sun_hours > 24 * n_days, 'sun_hours', NULL)]) AS rule,
           location_id, year, month
    FROM (SELECT *, day(last_day(make_date(year, month, 1))) AS n_days FROM calendar_readings)
)
WHERE rule IS NOT NULL
UNION ALL
SELECT observation_id, 'bad_month', location_id, year, month FROM readings WHERE month NOT BETWEEN 1 AND 12
