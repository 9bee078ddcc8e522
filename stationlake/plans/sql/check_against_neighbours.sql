SELECT own.location_id, own.year, own.month, own.metric, own.value, own.anomaly,
       count(*)::INT AS n_witnesses, min(abs(own.anomaly - other.anomaly)) AS smallest_difference
FROM temperature_anomalies own
JOIN distances USING (location_id)
JOIN temperature_anomalies other
  ON other.location_id = neighbour_id
 AND other.year = own.year AND other.month = own.month AND other.metric = own.metric
WHERE abs(own.anomaly) > 4 + 1e-9 AND distance_km <= 100
GROUP BY ALL
HAVING n_witnesses >= 3 AND smallest_difference > 4 + 1e-9
