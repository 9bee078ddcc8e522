SELECT year // 10 * 10 AS decade, count(*) AS n_months,
       round(avg(billionths.tmax) / 1e8) / 10 AS avg_tmax,
       round(avg(billionths.tmin) / 1e8) / 10 AS avg_tmin,
       round(avg(billionths.rain) / 1e8) / 10 AS avg_rain
FROM current_versions
GROUP BY 1
