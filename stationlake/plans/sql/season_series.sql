SELECT location_id, (month_index + 1) // 12 AS season_year,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season,
       count(*)::INT AS n_months,
       if(count(tmax_c) = 3, avg(tmax_c), NULL) AS avg_tmax,
       if(count(tmin_c) = 3, avg(tmin_c), NULL) AS avg_tmin,
       if(count(air_frost_days) = 3, sum(air_frost_days), NULL) AS frost_days,
       if(count(rain_mm) = 3, sum(rain_mm), NULL) AS total_rain,
       if(count(sun_hours) = 3, sum(sun_hours), NULL) AS total_sun
FROM calendar_readings
GROUP BY 1, 2, 3
