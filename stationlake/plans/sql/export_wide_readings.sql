SELECT observation_id, locations.*, readings.* EXCLUDE (observation_id, location_id, tmax_n, tmin_n, rain_n, sun_n)
FROM readings JOIN locations USING (location_id)
