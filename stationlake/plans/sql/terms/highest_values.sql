-- The ten highest values of each metric.
SELECT metric,
       row_number() OVER (PARTITION BY metric ORDER BY value DESC, year, month, location_id)::INT AS position,
       location_id, year, month, value
FROM metric_values
WHERE value IS NOT NULL
QUALIFY position <= 10
