-- One parsed record per data line.
SELECT station, dropped_at, line_no, try_cast(words[1] AS INT) AS year, try_cast(words[2] AS INT) AS month,
       numbers[1] AS tmax_c, numbers[1] IS NOT NULL AND ends_with(marked[1], '*') AS tmax_estimated,
       numbers[2] AS tmin_c, numbers[2] IS NOT NULL AND ends_with(marked[2], '*') AS tmin_estimated,
       numbers[3] AS air_frost_days, numbers[3] IS NOT NULL AND ends_with(marked[3], '*') AS air_frost_estimated,
       numbers[4] AS rain_mm, numbers[4] IS NOT NULL AND ends_with(marked[4], '*') AS rain_estimated,
       numbers[5] AS sun_hours, numbers[5] IS NOT NULL AND ends_with(marked[5], '*') AS sun_estimated,
       contains(line_text, 'Provisional') AS is_provisional,
       {words: words, cells: cells[:5], numbers: numbers} AS raw,
       {tmax: round(numbers[1] * 1e9), tmin: round(numbers[2] * 1e9), rain: round(numbers[4] * 1e9)} AS billionths
FROM (
    SELECT *,
           list_append(cells[:4], rtrim(cells[5], '#')) AS marked,
           [regexp_replace(cell, '\*$', '') FOR cell IN marked] AS bare,
           [if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN bare] AS numbers
    FROM split_lines
    WHERE is_data
)
