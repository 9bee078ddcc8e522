WITH temperatures AS (
    SELECT *, if(metric = 'tmax_c', 'high', 'low') AS kind, if(metric = 'tmax_c', value, -value) AS extremity
    FROM metric_values
    WHERE value IS NOT NULL AND month BETWEEN 1 AND 12 AND metric IN ('tmax_c', 'tmin_c')
)
SELECT location_id, later.year, month, kind, later.value,
       first(earlier.value ORDER BY earlier.extremity DESC) AS previous_value,
       first(earlier.year ORDER BY earlier.extremity DESC, earlier.year) AS previous_year
FROM temperatures later JOIN temperatures earlier USING (location_id, month, kind)
WHERE earlier.year < later.year
GROUP BY location_id, later.year, month, kind, later.value
HAVING count(*) >= 10 AND bool_and(later.extremity > earlier.extremity)
