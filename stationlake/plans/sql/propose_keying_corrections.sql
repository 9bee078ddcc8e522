WITH candidates AS (
    SELECT location_id, year, month, metric, value, normal,
           unnest(['swapped', 'wrong_sign', 'tenfold']) AS mistake,
           unnest([if(tmin_c > tmax_c, if(metric = 'tmax_c', tmin_c, tmax_c), NULL), -value, value / 10]) AS meant
    FROM temperature_anomalies JOIN readings USING (location_id, year, month)
    WHERE abs(anomaly) > 8 + 1e-9 OR tmin_c > tmax_c
)
SELECT *
FROM candidates
WHERE abs(meant - normal) <= 4 + 1e-9 AND abs(meant - normal) < abs(value - normal) - 1e-9
QUALIFY row_number() OVER (PARTITION BY location_id, year, month, metric ORDER BY abs(meant - normal), mistake) = 1
