-- Readings of known stations, under the station's name.
SELECT name AS station, readings.* FROM readings JOIN locations USING (location_id)
