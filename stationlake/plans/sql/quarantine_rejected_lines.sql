SELECT station, dropped_at, line_no,
       CASE WHEN len(words) = 0 THEN 'blank' WHEN is_dated THEN 'too_few_cells' ELSE 'not_data' END AS reason,
       line_text
FROM split_lines
WHERE NOT is_data
