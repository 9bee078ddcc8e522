-- Each station's five wettest and five driest months.
SELECT location_id, kind,
       row_number() OVER (
           PARTITION BY location_id, kind ORDER BY if(kind = 'wettest', -rain_mm, rain_mm), year, month
       )::INT AS position,
       year, month, rain_mm
FROM (SELECT *, unnest(['wettest', 'driest']) AS kind FROM rain_readings)
QUALIFY position <= 5
