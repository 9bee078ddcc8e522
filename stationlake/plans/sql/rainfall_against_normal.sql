WITH chosen AS (
    SELECT location_id, month, if(rain_mm >= 0, rain_mm, NULL) AS rain_mm FROM calendar_readings WHERE year = 2025
)
SELECT location_id, month, chosen.rain_mm,
       avg(other.rain_mm) AS normal_mm,
       chosen.rain_mm - avg(other.rain_mm) AS anomaly_mm,
       count(other.rain_mm)::INT AS n_years,
       if(chosen.rain_mm IS NULL, NULL, 1 + count(*) FILTER (other.rain_mm > chosen.rain_mm))::INT AS wet_rank
FROM chosen LEFT JOIN rain_readings other USING (location_id, month)
GROUP BY location_id, month, chosen.rain_mm
