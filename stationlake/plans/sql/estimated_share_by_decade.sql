SELECT decade, metric, count(*) AS n_values, count(*) FILTER (estimated) AS n_estimated,
       avg(estimated::INT) AS share, count(DISTINCT location_id) FILTER (estimated) AS n_stations
FROM metric_values
WHERE value IS NOT NULL
GROUP BY decade, metric
