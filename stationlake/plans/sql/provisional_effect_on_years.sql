SELECT station, year,
       count(*) AS n_months,
       count(*) FILTER (is_provisional) AS n_provisional,
       round(avg(billionths.tmax) / 1e8) / 10 AS avg_tmax,
       round(sum(billionths.rain) / 1e8) / 10 AS total_rain,
       round(avg(billionths.tmax) FILTER (NOT is_provisional) / 1e8) / 10 AS avg_tmax_final,
       round(sum(billionths.rain) FILTER (NOT is_provisional) / 1e8) / 10 AS total_rain_final
FROM current_versions
WHERE month BETWEEN 1 AND 12
GROUP BY station, year
HAVING bool_or(is_provisional)
