SELECT location_id, count(DISTINCT earlier.year)::INT + 1 AS n_years,
       10 * median((later.avg_tmax - earlier.avg_tmax) / (later.year - earlier.year)) AS slope_per_decade,
       sum(sign(later.tmax_n - earlier.tmax_n))::BIGINT AS trend_score
FROM annual_values earlier JOIN annual_values later USING (location_id)
WHERE earlier.year < later.year
GROUP BY location_id
HAVING n_years >= 20
