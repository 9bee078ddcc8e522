SELECT row_number() OVER (ORDER BY year DESC, month DESC, location_id)::INT AS position,
       location_id, year, month, tmax_c, tmin_c, rain_mm, sun_hours,
       (SELECT count(*) FROM observations) AS n_observations,
       (SELECT min(year) FROM date_time) AS first_year,
       (SELECT max(year) FROM date_time) AS last_year
FROM readings
QUALIFY position <= 3
