-- Per station: reports, time span, active months and locations.
SELECT station_id, count(*) AS reports, min((CAST(year AS BIGINT) * 100000000 + month * 1000000 + day * 10000 + hour * 100 + minute)) AS first_time, max((CAST(year AS BIGINT) * 100000000 + month * 1000000 + day * 10000 + hour * 100 + minute)) AS last_time,
    count(DISTINCT (year, month)) AS active_months, count(DISTINCT (latitude, longitude)) AS locations
FROM station_minute GROUP BY station_id
