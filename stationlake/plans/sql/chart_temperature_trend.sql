SELECT location_id, year, avg_tmax, avg_tmin FROM annual_values
