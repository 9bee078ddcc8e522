SELECT * FROM latest_months WHERE position <= 6
