SELECT 'temp_by_month' AS report, month::VARCHAR AS label,
       unnest(['tmax_c', 'tmin_c']) AS measure, unnest([avg_tmax, avg_tmin]) AS value
FROM month_means
UNION ALL
SELECT 'rain_by_season', season, unnest(['total', 'mean']), unnest([total_rain, avg_rain_per_month]) FROM season_rain
UNION ALL
SELECT 'decades', decade::VARCHAR, unnest(['tmax_c', 'tmin_c', 'rain_mm']), unnest([avg_tmax, avg_tmin, avg_rain])
FROM decade_means
UNION ALL
SELECT if(metric = 'tmax_c', 'hottest', 'coldest'), position::VARCHAR, metric, value
FROM highest_values
WHERE metric IN ('tmax_c', 'air_frost_days')
UNION ALL
SELECT 'sunshine', classification, 'n_months', n_months FROM sunshine_classes
