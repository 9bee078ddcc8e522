-- The haversine distance between every two placed stations: the brute force that the grid must equal.
SELECT a.location_id, b.location_id AS neighbour_id,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_km
FROM placed_stations a JOIN placed_stations b ON a.location_id <> b.location_id
