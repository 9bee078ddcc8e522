WITH newest AS (
    SELECT * FROM records
    QUALIFY dropped_at = max(dropped_at) OVER (PARTITION BY station)
        AND line_no = max(line_no) OVER (PARTITION BY station, dropped_at, year, month)
), stretches AS (
    SELECT station, dropped_at, min([year, month]) AS earliest, max([year, month]) AS latest FROM newest GROUP BY ALL
), fates AS (
    SELECT station, stretches.dropped_at,
           CASE WHEN s.location_id IS NULL THEN 'inserted' WHEN n.line_no IS NOT NULL THEN 'replaced'
                WHEN [year, month] BETWEEN earliest AND latest THEN 'deleted' ELSE 'kept' END AS fate,
           if(fate = 'kept', s.rain_n, n.billionths.rain) AS rain_after
    FROM newest n FULL JOIN stored_months s USING (station, year, month) JOIN stretches USING (station)
)
SELECT station, dropped_at,
       count(*) FILTER (fate = 'replaced') AS n_replaced,
       count(*) FILTER (fate = 'inserted') AS n_inserted,
       count(*) FILTER (fate = 'deleted') AS n_deleted,
       count(*) FILTER (fate <> 'deleted') AS n_after,
       round(sum(rain_after) / 1e8) / 10 AS total_rain_after
FROM fates
GROUP BY station, dropped_at
