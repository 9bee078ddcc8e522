SELECT *, slope_since - slope_before AS speed_up
FROM (
    SELECT location_id,
           (count(*) FILTER (year < 1990))::INT AS n_before,
           (count(*) FILTER (year >= 1990))::INT AS n_since,
           if(n_before >= 10, 10 * regr_slope(avg_tmax, year) FILTER (year < 1990), NULL) AS slope_before,
           if(n_since >= 10, 10 * regr_slope(avg_tmax, year) FILTER (year >= 1990), NULL) AS slope_since
    FROM annual_values
    GROUP BY location_id
)
WHERE greatest(n_before, n_since) >= 10
