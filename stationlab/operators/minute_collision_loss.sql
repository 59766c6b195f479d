-- Rows per year in the station-minute and minute layouts.
WITH a AS (SELECT year, count(*) AS station_minute_rows FROM station_minute GROUP BY year),
b AS (SELECT year, count(*) AS minute_rows FROM minute_table GROUP BY year)
SELECT a.year, a.station_minute_rows, coalesce(b.minute_rows, 0) AS minute_rows,
    a.station_minute_rows - coalesce(b.minute_rows, 0) AS lost
FROM a LEFT JOIN b ON a.year = b.year
