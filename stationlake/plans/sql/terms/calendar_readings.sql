-- Readings of months 1 to 12; month_index counts calendar months from year 0.
SELECT *, year * 12 + month - 1 AS month_index FROM readings WHERE month BETWEEN 1 AND 12
