SELECT location_id, metric, count(*) AS n_readings, count(value) AS n_values, count(value) / count(*) AS share,
       min(year) FILTER (value IS NOT NULL) AS first_year, max(year) FILTER (value IS NOT NULL) AS last_year
FROM metric_values
GROUP BY location_id, metric
