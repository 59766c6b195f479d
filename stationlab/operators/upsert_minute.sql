-- Last line per minute across stations.
SELECT * FROM minute_table
