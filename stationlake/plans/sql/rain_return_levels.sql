WITH fits AS (
    SELECT location_id, count(*)::INT AS n_years,
           avg(wettest) - 0.5772156649 * stddev_samp(wettest) * sqrt(6) / pi() AS centre,
           stddev_samp(wettest) * sqrt(6) / pi() AS scale
    FROM (
        SELECT location_id, max(rain_mm) AS wettest FROM rain_readings GROUP BY location_id, year HAVING count(*) = 12
    )
    GROUP BY location_id
    HAVING count(*) >= 20
)
SELECT *,
       centre - scale * ln(-ln(1 - 1 / 10)) AS level_10,
       centre - scale * ln(-ln(1 - 1 / 50)) AS level_50,
       centre - scale * ln(-ln(1 - 1 / 100)) AS level_100
FROM fits
