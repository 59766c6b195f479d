-- Last line per station and minute.
SELECT * FROM station_minute
