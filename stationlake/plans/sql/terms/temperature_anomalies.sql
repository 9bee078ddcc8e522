-- Each temperature against the mean of the station's other years, given ten years in all.
SELECT location_id, year, month, metric, value,
       (sum(value) OVER same_month - value) / (count(*) OVER same_month - 1) AS normal,
       value - normal AS anomaly
FROM metric_values
WHERE month BETWEEN 1 AND 12 AND metric IN ('tmax_c', 'tmin_c') AND value IS NOT NULL
WINDOW same_month AS (PARTITION BY location_id, month, metric)
QUALIFY count(*) OVER same_month >= 10
