WITH both_sides AS (
    SELECT 'files' AS side, * FROM current_versions
    UNION ALL BY NAME
    SELECT 'store' AS side, * FROM stored_months
), contents AS (
    SELECT side, station, year, month,
           {tmax_c: tmax_c, tmax_estimated: tmax_estimated::INT, tmin_c: tmin_c, tmin_estimated: tmin_estimated::INT,
            air_frost_days: air_frost_days, air_frost_estimated: air_frost_estimated::INT,
            rain_mm: rain_mm, rain_estimated: rain_estimated::INT,
            sun_hours: sun_hours, sun_estimated: sun_estimated::INT} AS content
    FROM both_sides
)
SELECT station, year, month, unnest(coalesce(f.content, s.content)),
       CASE WHEN s.side IS NULL THEN 'inserted' WHEN f.side IS NULL THEN 'kept'
            WHEN f.content IS NOT DISTINCT FROM s.content THEN 'unchanged' ELSE 'updated' END AS action
FROM (FROM contents WHERE side = 'files') f
FULL JOIN (FROM contents WHERE side = 'store') s USING (station, year, month)
