-- Each maximum against the station's mean for the calendar month.
SELECT location_id, year, month, tmax_c,
       avg(tmax_c) OVER same_month AS normal,
       (tmax_n * count(tmax_n) OVER same_month - sum(tmax_n) OVER same_month)
           / (count(tmax_n) OVER same_month * 1e9) AS anomaly
FROM calendar_readings
WINDOW same_month AS (PARTITION BY location_id, month)
