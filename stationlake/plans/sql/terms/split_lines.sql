-- Each distinct raw line with its words, and its cells: what follows year and month.
SELECT *, is_dated AND len(cells) >= 5 AS is_data
FROM (
    SELECT *,
           regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS words,
           list_filter([replace(word, 'Provisional', '') FOR word IN words[3:]], lambda cell: cell <> '') AS cells,
           coalesce(regexp_full_match(words[1], '[0-9]{4}') AND regexp_full_match(words[2], '[0-9]{1,2}'), false)
               AS is_dated
    FROM (SELECT DISTINCT * FROM station_lines)
)
