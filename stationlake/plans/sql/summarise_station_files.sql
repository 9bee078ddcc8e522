SELECT station, dropped_at,
       count(*) AS n_lines,
       count(year) AS n_records,
       count(*) FILTER (is_provisional) AS n_provisional,
       arg_min(year, line_no) AS first_year,
       arg_max(year, line_no) AS last_year,
       if(count(year) = 0, 'no_data', 'ok') AS status
FROM split_lines LEFT JOIN records USING (station, dropped_at, line_no)
GROUP BY station, dropped_at
