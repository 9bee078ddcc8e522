WITH RECURSIVE links AS (
    SELECT * FROM distances WHERE distance_km <= 2
), reached AS (
    SELECT location_id, location_id AS member FROM locations
    UNION
    SELECT reached.location_id, links.neighbour_id FROM reached JOIN links ON links.location_id = reached.member
)
SELECT location_id, min(member) AS site_id, count(*) AS n_stations FROM reached GROUP BY location_id
