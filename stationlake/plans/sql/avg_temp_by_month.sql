SELECT * FROM month_means
