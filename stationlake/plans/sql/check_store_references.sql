SELECT 'missing_location' AS rule, observation_id AS row_id FROM observations ANTI JOIN locations USING (location_id)
UNION ALL
SELECT 'missing_date', observation_id FROM observations ANTI JOIN date_time USING (date_id)
UNION ALL
SELECT 'missing_metrics', observation_id FROM observations ANTI JOIN weather_metrics USING (metric_id)
UNION ALL
SELECT if(count(observation_id) = 0, 'unused_metrics', 'shared_metrics'), metric_id
FROM weather_metrics LEFT JOIN observations USING (metric_id)
GROUP BY metric_id
HAVING count(observation_id) <> 1
UNION ALL
SELECT 'empty_station', location_id FROM locations ANTI JOIN observations USING (location_id)
