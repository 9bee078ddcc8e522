SELECT * FROM (
    SELECT CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY station, year, month, fault ORDER BY line_no) > 1
                    THEN 'repeated_month'
                WHEN month NOT BETWEEN 1 AND 12 THEN 'month_range' END AS rule,
           station, line_no::BIGINT AS position
    FROM body_lines
    UNION ALL
    SELECT CASE WHEN NOT regexp_matches(coalesce(name, ''), '[^ \t\n\v\f\r]') THEN 'name_missing'
                WHEN row_number() OVER (PARTITION BY name ORDER BY entry_id) > 1 THEN 'name_repeated' END,
           name, entry_id
    FROM station_register
)
WHERE rule IS NOT NULL
