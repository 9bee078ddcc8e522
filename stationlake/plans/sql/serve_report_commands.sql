SELECT command_id,
       CASE WHEN hint IS NOT NULL THEN 'weather_in'
            WHEN text LIKE '%average temp%' OR text LIKE '%avg temp%' THEN 'avg_temp'
            WHEN text GLOB 'rainfall trend [0-9][0-9][0-9][0-9]*' THEN 'rainfall_trend'
            WHEN text LIKE '%rainfall%' AND text LIKE '%season%' THEN 'rainfall_by_season'
            WHEN text LIKE '%hottest%' THEN 'hottest'
            WHEN text LIKE '%coldest%' THEN 'coldest'
            WHEN text LIKE '%sunny%' OR text LIKE '%cloudy%' THEN 'sunny_vs_cloudy'
            WHEN text LIKE '%decade%' THEN 'decade_trends'
            WHEN text IN ('help', '?') THEN 'help'
            ELSE 'unrecognised' END AS report,
       if(report = 'rainfall_trend', text[16:19], hint) AS argument
FROM command_texts
