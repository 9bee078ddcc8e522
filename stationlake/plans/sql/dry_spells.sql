WITH dry AS (
    SELECT *, avg(rain_mm) OVER same_month - rain_mm AS deficit
    FROM rain_readings
    WINDOW same_month AS (PARTITION BY location_id, month)
    QUALIFY rain_n * count(*) OVER same_month < sum(rain_n) OVER same_month
)
SELECT location_id, min(year) AS start_year, arg_min(month, month_index) AS start_month,
       max(year) AS end_year, arg_max(month, month_index) AS end_month,
       count(*)::INT AS n_months, sum(deficit) AS deficit_mm
FROM (SELECT *, month_index - row_number() OVER (PARTITION BY location_id ORDER BY month_index) AS spell FROM dry)
GROUP BY location_id, spell
HAVING count(*) >= 6
