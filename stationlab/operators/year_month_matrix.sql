-- 2001-2009 grid of monthly means, 0 where a month is empty.
WITH req AS (
    SELECT request_id, station_id, row_limit,
        CASE WHEN lower(regexp_replace(indicator, '^\s+|\s+$', '', 'g')) IN ('tmpf', 'dwpf', 'relh', 'drct', 'sknt', 'alti', 'vsby', 'gust', 'skyl1', 'skyl2', 'skyl3', 'skyl4', 'feel')
             THEN lower(regexp_replace(indicator, '^\s+|\s+$', '', 'g')) END AS ind
    FROM history_requests
),
ranked AS (
    SELECT r.request_id, r.row_limit, s.year, s.month, s.day, s.hour, s.minute,
        CAST(CASE r.ind WHEN 'tmpf' THEN s.tmpf WHEN 'dwpf' THEN s.dwpf WHEN 'relh' THEN s.relh WHEN 'drct' THEN s.drct WHEN 'sknt' THEN s.sknt WHEN 'alti' THEN s.alti WHEN 'vsby' THEN s.vsby WHEN 'gust' THEN s.gust WHEN 'skyl1' THEN s.skyl1 WHEN 'skyl2' THEN s.skyl2 WHEN 'skyl3' THEN s.skyl3 WHEN 'skyl4' THEN s.skyl4 WHEN 'feel' THEN s.feel END AS DOUBLE) AS value,
        row_number() OVER (PARTITION BY r.request_id
                           ORDER BY s.year, s.month, s.day, s.hour, s.minute) AS rn
    FROM req r JOIN station_minute s ON s.station_id = r.station_id
    WHERE r.ind IS NOT NULL AND (r.row_limit IS NULL OR r.row_limit >= 1)
),
hist AS (
    SELECT request_id, year, month, day, hour, minute, value FROM ranked
    WHERE (row_limit IS NULL OR rn <= row_limit) AND value IS NOT NULL
),
mon AS (SELECT request_id, year, month, avg(value) AS mean FROM hist GROUP BY ALL),
spine AS (
    SELECT r.request_id, y.year FROM req r, range(2001, 2010) AS y(year)
    WHERE r.ind IS NOT NULL AND (r.row_limit IS NULL OR r.row_limit >= 1)
)
SELECT s.request_id, CAST(s.year AS INTEGER) AS year,
    coalesce(max(CASE WHEN m.month = 1 THEN m.mean END), 0) AS m1,
    coalesce(max(CASE WHEN m.month = 2 THEN m.mean END), 0) AS m2,
    coalesce(max(CASE WHEN m.month = 3 THEN m.mean END), 0) AS m3,
    coalesce(max(CASE WHEN m.month = 4 THEN m.mean END), 0) AS m4,
    coalesce(max(CASE WHEN m.month = 5 THEN m.mean END), 0) AS m5,
    coalesce(max(CASE WHEN m.month = 6 THEN m.mean END), 0) AS m6,
    coalesce(max(CASE WHEN m.month = 7 THEN m.mean END), 0) AS m7,
    coalesce(max(CASE WHEN m.month = 8 THEN m.mean END), 0) AS m8,
    coalesce(max(CASE WHEN m.month = 9 THEN m.mean END), 0) AS m9,
    coalesce(max(CASE WHEN m.month = 10 THEN m.mean END), 0) AS m10,
    coalesce(max(CASE WHEN m.month = 11 THEN m.mean END), 0) AS m11,
    coalesce(max(CASE WHEN m.month = 12 THEN m.mean END), 0) AS m12
FROM spine s LEFT JOIN mon m ON m.request_id = s.request_id AND m.year = s.year
GROUP BY s.request_id, s.year
