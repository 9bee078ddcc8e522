WITH passages AS (
    SELECT *, regexp_extract(line_text, 'Lat (-?[0-9]+\.[0-9]+) Lon (-?[0-9]+\.[0-9]+)(?:, (-?[0-9]+) ?m)?',
                             ['lat', 'lon', 'height']) AS site
    FROM station_lines
), headers AS (
    SELECT station, try_cast(site.lat AS DOUBLE) AS latitude, try_cast(site.lon AS DOUBLE) AS longitude,
           try_cast(site.height AS DOUBLE) AS elevation_m
    FROM passages
    WHERE site.lat <> ''
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY dropped_at DESC, line_no DESC) = 1
)
SELECT h.*, l.location_id,
       CASE WHEN l.location_id IS NULL THEN 'unknown'
            WHEN isfinite(h.latitude - l.latitude) AND h.latitude <> l.latitude THEN 'differs'
            WHEN isfinite(h.longitude - l.longitude) AND h.longitude <> l.longitude THEN 'differs'
            WHEN isfinite(h.elevation_m - l.elevation_m) AND h.elevation_m <> l.elevation_m THEN 'differs'
            ELSE 'agrees'
       END AS status
FROM headers h LEFT JOIN locations l ON l.name = h.station
