-- Each known station's readings, numbered from the latest.
SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY year DESC, month DESC)::INT AS position,
       name, latitude, longitude, elevation_m, year, month, tmax_c, tmin_c, rain_mm, sun_hours
FROM readings JOIN locations USING (location_id)
