SELECT location_id, month, metric, count(*) AS n_values, count(*) FILTER (estimated) AS n_estimated,
       avg(value) AS mean_all, avg(value) FILTER (NOT estimated) AS mean_measured
FROM metric_values
WHERE value IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY location_id, month, metric
HAVING bool_or(estimated)
