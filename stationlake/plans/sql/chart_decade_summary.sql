SELECT location_id, decade, decade || 's' AS label, avg(tmax_c) AS avg_tmax,
       if(sum(tmax_n - 14500000000) < 0, 'cool', 'warm') AS band
FROM readings
GROUP BY location_id, decade
HAVING count(tmax_c) > 0
