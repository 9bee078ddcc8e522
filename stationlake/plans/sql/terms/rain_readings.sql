-- Calendar months with a rainfall that is not negative.
SELECT * FROM calendar_readings WHERE rain_mm >= 0
