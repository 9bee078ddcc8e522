-- Observations with their date and values. The *_n columns hold a value in billionths, for exact sums.
SELECT *,
       round(tmax_c * 1e9)::HUGEINT AS tmax_n,
       round(tmin_c * 1e9)::HUGEINT AS tmin_n,
       round(rain_mm * 1e9)::HUGEINT AS rain_n,
       round(sun_hours * 1e9)::HUGEINT AS sun_n
FROM (
    SELECT observation_id, location_id, year, month, season, year // 10 * 10 AS decade,
           if(isfinite(tmax_c), tmax_c, NULL) AS tmax_c,
           coalesce(tmax_estimated = 1, false) AS tmax_estimated,
           if(isfinite(tmin_c), tmin_c, NULL) AS tmin_c,
           coalesce(tmin_estimated = 1, false) AS tmin_estimated,
           if(isfinite(air_frost_days), air_frost_days, NULL) AS air_frost_days,
           coalesce(air_frost_estimated = 1, false) AS air_frost_estimated,
           if(isfinite(rain_mm), rain_mm, NULL) AS rain_mm,
           coalesce(rain_estimated = 1, false) AS rain_estimated,
           if(isfinite(sun_hours), sun_hours, NULL) AS sun_hours,
           coalesce(sun_estimated = 1, false) AS sun_estimated
    FROM observations JOIN date_time USING (date_id) JOIN weather_metrics USING (metric_id)
)
