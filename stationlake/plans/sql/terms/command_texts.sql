-- Commands trimmed and in lower case, with the place that a "weather in" command asks for.
SELECT command_id, text,
       if(starts_with(text, 'weather in '), regexp_replace(text[12:], '^[ \t\n\v\f\r]+', ''), NULL) AS hint
FROM (
    SELECT command_id, lower(regexp_replace(command_text, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS text
    FROM report_commands
)
