SELECT station, latitude, longitude, elevation_m,
       count(*) AS n_observations, min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (tmax_estimated OR tmin_estimated OR air_frost_estimated OR rain_estimated OR sun_estimated)
           AS n_estimated,
       round(avg(billionths.tmax) / 1e8) / 10 AS avg_tmax,
       round(avg(billionths.tmin) / 1e8) / 10 AS avg_tmin,
       round(sum(billionths.rain) / 1e8) / 10 AS total_rain
FROM current_versions LEFT JOIN latest_entries USING (station)
GROUP BY station, latitude, longitude, elevation_m
