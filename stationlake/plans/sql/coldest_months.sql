SELECT position, location_id, year, month, value AS air_frost_days FROM highest_values WHERE metric = 'air_frost_days'
