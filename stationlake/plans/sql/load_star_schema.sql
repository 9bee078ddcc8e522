SELECT station, latitude, longitude, elevation_m, year, month,
       CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month BETWEEN 6 AND 8 THEN 'Summer' ELSE 'Autumn' END AS season,
       numbers[1] AS tmax_c, (fields[4] = 'True')::INT AS tmax_estimated,
       numbers[2] AS tmin_c, (fields[6] = 'True')::INT AS tmin_estimated,
       numbers[3] AS air_frost_days, (fields[8] = 'True')::INT AS air_frost_estimated,
       numbers[4] AS rain_mm, (fields[10] = 'True')::INT AS rain_estimated,
       numbers[5] AS sun_hours, (fields[12] = 'True')::INT AS sun_estimated
FROM body_lines LEFT JOIN latest_entries USING (station)
WHERE station IN (
    SELECT station FROM body_lines GROUP BY station HAVING count(fault) = 0 AND count(DISTINCT (year, month)) = count(*)
)
