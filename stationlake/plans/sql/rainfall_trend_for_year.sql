SELECT location_id, month, rain_mm FROM readings WHERE year = 2025
