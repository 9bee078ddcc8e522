SELECT metric, cell_text, count(*) AS n_cells, count(DISTINCT station) AS n_stations
FROM (
    SELECT station,
           unnest(['tmax_c', 'tmin_c', 'air_frost_days', 'rain_mm', 'sun_hours']) AS metric,
           unnest(raw.cells) AS cell_text,
           unnest(raw.numbers) AS value
    FROM records
)
WHERE value IS NULL AND cell_text <> '---'
GROUP BY metric, cell_text
