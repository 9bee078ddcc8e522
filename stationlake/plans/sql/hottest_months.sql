SELECT position, location_id, year, month, value AS tmax_c FROM highest_values WHERE metric = 'tmax_c'
