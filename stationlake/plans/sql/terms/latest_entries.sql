-- The register entry that counts for each name.
SELECT name AS station, latitude, longitude, elevation_m
FROM station_register
QUALIFY row_number() OVER (PARTITION BY name ORDER BY entered_at DESC, entry_id DESC) = 1
