SELECT *, count(*) FILTER (wet_rank = 1) OVER (PARTITION BY season) AS n_stations_wettest
FROM (
    SELECT location_id, season,
           round(sum(rain_n) / 1e8) / 10 AS total_rain,
           round(avg(rain_n) / 1e8) / 10 AS avg_rain_per_month,
           rank() OVER (PARTITION BY location_id ORDER BY round(sum(rain_n) / 1e8) DESC)::INT AS wet_rank
    FROM readings
    WHERE rain_n IS NOT NULL
    GROUP BY location_id, season
)
