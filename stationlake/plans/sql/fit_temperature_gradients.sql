-- Latitude is regressed out of both height and normal first, which leaves a fit in one variable.
WITH points AS (
    SELECT month, latitude, elevation_m / 100 AS height, avg(tmax_c) AS normal
    FROM calendar_readings JOIN placed_stations USING (location_id)
    WHERE year BETWEEN 1991 AND 2020 AND isfinite(elevation_m)
    GROUP BY location_id, month, latitude, elevation_m
    HAVING count(tmax_c) >= 10
), rests AS (
    SELECT *, height - latitude * regr_slope(height, latitude) OVER same_month AS own_height,
           regr_r2(height, latitude) OVER same_month < 1 - 1e-12 AS is_unique
    FROM points
    WINDOW same_month AS (PARTITION BY month)
), by_height AS (
    SELECT *, regr_slope(normal, own_height) FILTER (is_unique) OVER (PARTITION BY month) AS per_100m FROM rests
), planes AS (
    SELECT *, regr_slope(normal - per_100m * height, latitude) OVER same_month AS per_degree,
           regr_intercept(normal - per_100m * height, latitude) OVER same_month AS intercept
    FROM by_height
    WINDOW same_month AS (PARTITION BY month)
)
SELECT month, count(*) AS n_stations, intercept, per_degree, per_100m,
       sqrt(avg(pow(normal - intercept - per_degree * latitude - per_100m * height, 2))) AS rmse
FROM planes
GROUP BY month, intercept, per_degree, per_100m
