SELECT location_id, month, strftime(make_date(2000, month, 1), '%b') AS month_name, avg(rain_mm) AS avg_rain
FROM calendar_readings
GROUP BY location_id, month
HAVING count(rain_mm) > 0
