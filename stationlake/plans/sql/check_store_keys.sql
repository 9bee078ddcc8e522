WITH counts (table_name, key, n_rows, n_filled, n_different) AS (
    SELECT 'locations', 'location_id', count(*), count(location_id), count(DISTINCT location_id) FROM locations
    UNION ALL
    SELECT 'locations', 'name', count(*), count(name), count(DISTINCT name) FROM locations
    UNION ALL
    SELECT 'date_time', 'date_id', count(*), count(date_id), count(DISTINCT date_id) FROM date_time
    UNION ALL
    SELECT 'date_time', 'year, month', count(*), count(year || month), count(DISTINCT year || ' ' || month)
    FROM date_time
    UNION ALL
    SELECT 'weather_metrics', 'metric_id', count(*), count(metric_id), count(DISTINCT metric_id) FROM weather_metrics
    UNION ALL
    SELECT 'observations', 'observation_id', count(*), count(observation_id), count(DISTINCT observation_id)
    FROM observations
    UNION ALL
    SELECT 'observations', 'location_id, date_id', count(*), count(location_id || date_id),
           count(DISTINCT location_id || ' ' || date_id)
    FROM observations
    UNION ALL
    SELECT 'date_time', 'season', count(*), count(season), count(season) FROM date_time
    UNION ALL
    SELECT 'observations', 'metric_id', count(*), count(metric_id), count(metric_id) FROM observations
)
SELECT table_name, key, n_rows, n_rows - n_filled AS n_incomplete, n_filled - n_different AS n_repeated FROM counts
