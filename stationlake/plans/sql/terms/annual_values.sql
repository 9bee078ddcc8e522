-- Station-years in which every month has both temperatures.
SELECT location_id, year, avg(tmax_c) AS avg_tmax, avg(tmin_c) AS avg_tmin, sum(tmax_n) AS tmax_n
FROM calendar_readings
WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL
GROUP BY location_id, year
HAVING count(*) = 12
