SELECT location_id, month, avg(sun_hours) AS avg_sun,
       count(*) FILTER (is_sunnier) AS n_sunnier, count(*) FILTER (NOT is_sunnier) AS n_cloudier
FROM (
    SELECT *, sun_n * count(*) OVER same_month >= sum(sun_n) OVER same_month AS is_sunnier
    FROM calendar_readings
    WHERE sun_n IS NOT NULL
    WINDOW same_month AS (PARTITION BY location_id, month)
)
GROUP BY location_id, month
