SELECT location_id, metric, min(decade) AS first_decade, max(decade) AS last_decade,
       arg_min(mean, decade) AS first_mean, arg_max(mean, decade) AS last_mean,
       arg_max(mean, decade) - arg_min(mean, decade) AS rise,
       first(decade ORDER BY mean DESC, decade) AS warmest_decade,
       first(decade ORDER BY mean, decade) AS coolest_decade
FROM (
    SELECT location_id, metric, decade, sum(value_n) / (count(*) * 1e9) AS mean
    FROM metric_values
    WHERE value IS NOT NULL AND metric IN ('tmax_c', 'tmin_c')
    GROUP BY location_id, metric, decade
)
GROUP BY location_id, metric
HAVING count(*) >= 2
