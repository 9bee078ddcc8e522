SELECT location_id, decade,
       round(avg(tmax_n) / 1e8) / 10 AS avg_tmax,
       round(avg(tmin_n) / 1e8) / 10 AS avg_tmin,
       round(avg(rain_n) / 1e8) / 10 AS avg_rain
FROM readings
GROUP BY location_id, decade
