SELECT location_id, metric,
       (earlier + 1) // 12 AS start_year, (earlier + 1) % 12 + 1 AS start_month,
       (later - 1) // 12 AS end_year, (later - 1) % 12 + 1 AS end_month,
       later - earlier - 1 AS n_months
FROM (
    SELECT location_id, metric, year * 12 + month - 1 AS earlier,
           lead(year * 12 + month - 1) OVER (PARTITION BY location_id, metric ORDER BY year, month) AS later
    FROM metric_values
    WHERE value IS NOT NULL AND month BETWEEN 1 AND 12
)
WHERE later - earlier > 1
