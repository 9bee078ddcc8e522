SELECT classification, count(*) AS n_months
FROM (
    SELECT if(sun_n * count(*) OVER same_month >= sum(sun_n) OVER same_month,
              'Sunnier than average', 'Cloudier than average') AS classification
    FROM readings
    WHERE sun_n IS NOT NULL
    WINDOW same_month AS (PARTITION BY month)
)
GROUP BY classification
