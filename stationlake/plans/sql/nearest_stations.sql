SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY round(distance_km * 1000), neighbour_id)::INT AS position,
       neighbour_id, distance_km
FROM distances
WHERE distance_km <= 100
QUALIFY position <= 5
