SELECT hole.location_id, hole.year, hole.month, count(donor.tmax_c)::INT AS n_donors,
       hole.normal + sum(donor.anomaly / greatest(distance_km, 1))
                     / sum(1 / greatest(distance_km, 1)) FILTER (donor.tmax_c IS NOT NULL) AS tmax_estimate
FROM tmax_anomalies hole
SEMI JOIN placed_stations USING (location_id)
LEFT JOIN distances d ON d.location_id = hole.location_id AND d.distance_km <= 50
LEFT JOIN tmax_anomalies donor
    ON donor.location_id = d.neighbour_id AND donor.year = hole.year AND donor.month = hole.month
WHERE hole.tmax_c IS NULL
GROUP BY hole.location_id, hole.year, hole.month, hole.normal
