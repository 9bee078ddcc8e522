SELECT station, dropped_at, min(dropped_at) OVER (PARTITION BY station, content) AS first_dropped_at, n_records
FROM (
    SELECT station, dropped_at, list(raw.words ORDER BY line_no) AS content, count(*) AS n_records
    FROM records
    GROUP BY station, dropped_at
)
QUALIFY first_dropped_at < dropped_at
