SELECT location_id, year, min(location_id) OVER alike AS group_id, count(*) OVER alike AS n_stations
FROM (
    SELECT location_id, year, list([tmax_n, tmin_n, rain_n] ORDER BY month) AS content
    FROM calendar_readings
    WHERE tmax_c + tmin_c + rain_mm IS NOT NULL
    GROUP BY location_id, year
    HAVING count(*) = 12
)
WINDOW alike AS (PARTITION BY year, content)
QUALIFY n_stations > 1
