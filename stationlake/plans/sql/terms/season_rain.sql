SELECT season, round(sum(rain_n) / 1e8) / 10 AS total_rain, round(avg(rain_n) / 1e8) / 10 AS avg_rain_per_month
FROM readings
GROUP BY season
