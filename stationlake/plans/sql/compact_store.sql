SELECT 'observations' AS table_name, count(*) AS n_before, (SELECT count(*) FROM readings) AS n_after,
       count(*) FILTER (observation_id NOT IN (SELECT observation_id FROM readings)) AS n_set_aside
FROM observations
UNION ALL
SELECT 'weather_metrics', count(*), (SELECT count(*) FROM readings),
       count(*) FILTER (metric_id NOT IN (SELECT metric_id FROM observations JOIN date_time USING (date_id)))
FROM weather_metrics
