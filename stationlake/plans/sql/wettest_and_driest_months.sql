SELECT * FROM rain_extremes
