-- The lines of the tidy files below the header, with the fault that makes a line unsound.
SELECT *,
       CASE WHEN len(fields) <> 12 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1] || ',' || fields[2], '[0-9]{1,4},[0-9]{1,2}') THEN 'bad_date'
            WHEN list_count(numbers) < len([text FOR text IN texts IF text NOT IN ('', 'nan')]) THEN 'bad_value'
       END AS fault
FROM (
    SELECT station, line_no,
           string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields,
           try_cast(fields[1] AS INT) AS year,
           try_cast(fields[2] AS INT) AS month,
           [fields[3], fields[5], fields[7], fields[9], fields[11]] AS texts,
           [if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN texts] AS numbers
    FROM tidy_lines
    WHERE line_no > 1 AND regexp_matches(line_text, '[^ \t\n\v\f\r]')
)
