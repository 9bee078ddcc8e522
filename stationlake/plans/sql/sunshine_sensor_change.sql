WITH sunshine AS (
    SELECT *, ends_with(raw.cells[5], '#') AS automatic
    FROM current_versions
    WHERE month BETWEEN 1 AND 12 AND sun_hours IS NOT NULL
), ratios AS (
    SELECT station, sum(by_sensor) / nullif(sum(by_hand), 0) AS ratio
    FROM (
        SELECT station, avg(sun_hours) FILTER (automatic) AS by_sensor, avg(sun_hours) FILTER (NOT automatic) AS by_hand
        FROM sunshine
        GROUP BY station, month
        HAVING count(DISTINCT automatic) = 2
    )
    GROUP BY station
)
SELECT station,
       min(year) FILTER (automatic) AS change_year,
       min(year * 100 + month) FILTER (automatic) % 100 AS change_month,
       count(*) FILTER (NOT automatic) AS n_manual,
       count(*) FILTER (automatic) AS n_automatic,
       any_value(ratio) AS ratio
FROM sunshine LEFT JOIN ratios USING (station)
GROUP BY station
HAVING count(DISTINCT automatic) = 2
