WITH usual AS (
    SELECT location_id, sum(mean) AS usual_year
    FROM (SELECT location_id, avg(rain_mm) AS mean FROM rain_readings GROUP BY location_id, month)
    GROUP BY location_id
)
SELECT location_id, year, month, sum(rain_mm) OVER last_year AS rain_12m,
       100 * sum(rain_mm) OVER last_year / nullif(usual_year, 0) AS percent_of_normal
FROM rain_readings JOIN usual USING (location_id)
WINDOW last_year AS (PARTITION BY location_id ORDER BY month_index RANGE 11 PRECEDING)
QUALIFY count(*) OVER last_year = 12
