SELECT kind, month, count(*) AS n_extremes, count(DISTINCT location_id) AS n_stations,
       count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share
FROM rain_extremes
GROUP BY kind, month
