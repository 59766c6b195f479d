-- Lines with an earlier time than some earlier line of the same station.
WITH t AS (SELECT ingest_seq, station_id, (CAST(year AS BIGINT) * 100000000 + month * 1000000 + day * 10000 + hour * 100 + minute) AS time_code FROM stored),
r AS (
    SELECT *, max(time_code) OVER (PARTITION BY station_id ORDER BY ingest_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM t
)
SELECT ingest_seq, station_id, time_code, latest_before FROM r WHERE time_code < latest_before
