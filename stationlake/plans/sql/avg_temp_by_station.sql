SELECT location_id, month, round(avg(tmax_n) / 1e8) / 10 AS avg_tmax, round(avg(tmin_n) / 1e8) / 10 AS avg_tmin
FROM readings
GROUP BY location_id, month
