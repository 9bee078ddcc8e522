SELECT d.location_id, d.neighbour_id, count(*)::INT AS n_months,
       if(min(a.anomaly) < max(a.anomaly) AND min(b.anomaly) < max(b.anomaly), corr(a.anomaly, b.anomaly), NULL)
           AS correlation
FROM distances d
JOIN tmax_anomalies a ON a.location_id = d.location_id
JOIN tmax_anomalies b ON b.location_id = d.neighbour_id AND b.year = a.year AND b.month = a.month
WHERE d.distance_km <= 25 AND d.location_id < d.neighbour_id AND a.tmax_c IS NOT NULL AND b.tmax_c IS NOT NULL
GROUP BY d.location_id, d.neighbour_id
HAVING count(*) >= 60
