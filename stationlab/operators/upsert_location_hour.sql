-- Last line per location and hour.
SELECT * FROM location_hour
