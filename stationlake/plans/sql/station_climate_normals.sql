SELECT location_id, month, metric, count(*)::INT AS n_years, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS std_dev, min(value) AS lowest, max(value) AS highest
FROM metric_values
WHERE value IS NOT NULL AND month BETWEEN 1 AND 12 AND year BETWEEN 1991 AND 2020
GROUP BY location_id, month, metric
