-- Status of every history request.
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
cnt AS (SELECT request_id, count(*) AS rows FROM hist GROUP BY request_id),
known AS (SELECT DISTINCT station_id FROM station_minute)
SELECT r.request_id, r.ind AS indicator,
    CASE WHEN r.ind IS NULL THEN 'bad_indicator'
         WHEN r.row_limit < 1 THEN 'bad_limit'
         WHEN k.station_id IS NULL THEN 'no_station'
         WHEN coalesce(c.rows, 0) = 0 THEN 'no_values'
         ELSE 'ok' END AS status,
    coalesce(c.rows, 0) AS rows
FROM req r LEFT JOIN known k ON k.station_id = r.station_id
LEFT JOIN cnt c ON c.request_id = r.request_id
