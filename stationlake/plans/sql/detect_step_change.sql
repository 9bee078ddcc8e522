WITH annual AS (
    SELECT location_id, year, avg(tmax_c) AS value FROM calendar_readings GROUP BY ALL HAVING count(tmax_c) = 12
), pairs AS (
    SELECT d.location_id, d.neighbour_id,
           list(a.year ORDER BY a.year) AS shared, list(a.value - b.value ORDER BY a.year) AS differences
    FROM distances d
    JOIN annual a ON a.location_id = d.location_id
    JOIN annual b ON b.location_id = d.neighbour_id AND b.year = a.year
    WHERE d.distance_km <= 50
    GROUP BY d.location_id, d.neighbour_id, d.distance_km
    HAVING count(*) >= 20
    QUALIFY row_number() OVER (PARTITION BY d.location_id ORDER BY round(d.distance_km * 1000), d.neighbour_id) = 1
), splits AS (
    SELECT location_id, neighbour_id, shared[p + 1] AS break_year,
           list_avg(differences[p + 1:]) - list_avg(differences[:p]) AS shift,
           shift * shift * p * (len(shared) - p) / len(shared) AS score
    FROM (SELECT *, unnest(generate_series(5, len(shared) - 5)) AS p FROM pairs)
)
SELECT *
FROM (FROM splits QUALIFY score >= max(score) OVER (PARTITION BY location_id) - 1e-9)
QUALIFY break_year = min(break_year) OVER (PARTITION BY location_id)
