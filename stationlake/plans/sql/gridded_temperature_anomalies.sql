WITH temperatures AS (
    SELECT location_id, year, month, (tmax_c + tmin_c) / 2 AS temperature
    FROM calendar_readings
    WHERE tmax_c + tmin_c IS NOT NULL
), baselines AS (
    SELECT location_id, month, avg(temperature) AS baseline
    FROM temperatures
    WHERE year BETWEEN 1991 AND 2020
    GROUP BY location_id, month
    HAVING count(*) >= 15
)
SELECT floor(latitude / 5)::INT * 5 AS cell_lat, floor(longitude / 5)::INT * 5 AS cell_lon, year, month,
       count(*)::INT AS n_stations, avg(temperature - baseline) AS anomaly
FROM temperatures JOIN baselines USING (location_id, month) JOIN placed_stations USING (location_id)
GROUP BY cell_lat, cell_lon, year, month
