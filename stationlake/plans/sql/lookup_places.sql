WITH found AS (
    SELECT command_id, count(location_id) AS n_matches, min(location_id) AS location_id,
           arg_min(name, location_id) AS name
    FROM command_texts LEFT JOIN locations ON contains(lower(name), hint)
    WHERE hint IS NOT NULL
    GROUP BY command_id
)
SELECT found.*, year, month, tmax_c, tmin_c, rain_mm, sun_hours
FROM found LEFT JOIN (FROM latest_months WHERE position = 1) USING (location_id)
