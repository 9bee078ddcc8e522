SELECT location_id, if(metric = 'tmax_c', 'hottest', 'coldest') AS kind,
       row_number() OVER (PARTITION BY location_id, metric ORDER BY value DESC, year, month)::INT AS position,
       year, month, value
FROM metric_values
WHERE value IS NOT NULL AND metric IN ('tmax_c', 'air_frost_days')
QUALIFY position <= 10
