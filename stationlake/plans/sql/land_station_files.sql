SELECT DISTINCT station, dropped_at, line_no, line_text FROM station_lines
