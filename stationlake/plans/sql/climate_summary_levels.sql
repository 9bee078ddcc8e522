SELECT CASE grouping(location_id, decade, season)
           WHEN 1 THEN 'station_decade' WHEN 2 THEN 'station_season' WHEN 3 THEN 'station'
           WHEN 4 THEN 'decade_season' ELSE 'all' END AS level,
       location_id, decade, season, count(*) AS n_readings,
       round(avg(tmax_n) / 1e8) / 10 AS avg_tmax, round(avg(tmin_n) / 1e8) / 10 AS avg_tmin,
       round(avg(rain_n) / 1e8) / 10 AS avg_rain, round(sum(rain_n) / 1e8) / 10 AS total_rain
FROM readings
GROUP BY GROUPING SETS ((location_id, decade), (location_id, season), (location_id), (decade, season), ())
HAVING count(*) > 0
