SELECT * FROM decade_means
