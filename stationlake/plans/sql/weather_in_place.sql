SELECT * EXCLUDE (location_id)
FROM latest_months
WHERE position <= 6 AND location_id = (SELECT min(location_id) FROM locations WHERE contains(lower(name), 'haven'))
