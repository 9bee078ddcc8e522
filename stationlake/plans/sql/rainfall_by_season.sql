SELECT *, row_number() OVER (ORDER BY total_rain DESC NULLS LAST, season)::INT AS position FROM season_rain
