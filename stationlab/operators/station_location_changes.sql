-- Stations at two or more locations, one row per location.
WITH l AS (
    SELECT station_id, latitude, longitude, count(*) AS rows, min((CAST(year AS BIGINT) * 100000000 + month * 1000000 + day * 10000 + hour * 100 + minute)) AS first_time, max((CAST(year AS BIGINT) * 100000000 + month * 1000000 + day * 10000 + hour * 100 + minute)) AS last_time
    FROM station_minute GROUP BY station_id, latitude, longitude
)
SELECT station_id, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, rows, first_time, last_time
FROM l WHERE station_id IN (SELECT station_id FROM l GROUP BY station_id HAVING count(*) >= 2)
