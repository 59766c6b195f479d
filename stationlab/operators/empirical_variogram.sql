-- Binned empirical semivariogram, 20 lags.
WITH req AS (
    SELECT *, CASE WHEN lower(regexp_replace(indicator, '^\s+|\s+$', '', 'g')) IN ('tmpf', 'dwpf', 'relh', 'drct', 'sknt', 'alti', 'vsby', 'gust', 'skyl1', 'skyl2', 'skyl3', 'skyl4', 'feel') THEN lower(regexp_replace(indicator, '^\s+|\s+$', '', 'g')) END AS ind,
        nugget IS NOT NULL AND partial_sill IS NOT NULL AND range_deg IS NOT NULL AS has_model
    FROM map_requests
),
pts AS (
    SELECT r.request_id, CAST(m.latitude AS DOUBLE) AS latitude, CAST(m.longitude AS DOUBLE) AS longitude,
        CASE r.ind WHEN 'tmpf' THEN CAST(m.tmpf AS DOUBLE) WHEN 'dwpf' THEN CAST(m.dwpf AS DOUBLE) WHEN 'relh' THEN CAST(m.relh AS DOUBLE) WHEN 'drct' THEN CAST(m.drct AS DOUBLE) WHEN 'sknt' THEN CAST(m.sknt AS DOUBLE) WHEN 'alti' THEN CAST(m.alti AS DOUBLE) WHEN 'vsby' THEN CAST(m.vsby AS DOUBLE) WHEN 'gust' THEN CAST(m.gust AS DOUBLE) WHEN 'skyl1' THEN CAST(m.skyl1 AS DOUBLE) WHEN 'skyl2' THEN CAST(m.skyl2 AS DOUBLE) WHEN 'skyl3' THEN CAST(m.skyl3 AS DOUBLE) WHEN 'skyl4' THEN CAST(m.skyl4 AS DOUBLE) WHEN 'feel' THEN CAST(m.feel AS DOUBLE) END AS value
    FROM req r JOIN location_hour m
      ON m.year = r.year AND m.month = r.month AND m.day = r.day AND m.hour = r.hour
    WHERE r.ind IS NOT NULL
      AND CAST(m.latitude AS DOUBLE) BETWEEN r.lat_min AND r.lat_max
      AND CAST(m.longitude AS DOUBLE) BETWEEN r.lon_min AND r.lon_max
),
points AS (SELECT * FROM pts WHERE value IS NOT NULL),
pairs AS (
    SELECT a.request_id, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2,
        sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude) + (a.longitude - b.longitude) * (a.longitude - b.longitude)) AS h,
        (a.value - b.value) * (a.value - b.value) / 2 AS semivariance
    FROM points a JOIN points b ON a.request_id = b.request_id
      AND (a.latitude < b.latitude OR (a.latitude = b.latitude AND a.longitude < b.longitude))
),
b AS (SELECT request_id, min(h) AS lo, max(h) AS hi FROM pairs GROUP BY request_id),
binned AS (
    SELECT p.*, CASE WHEN b.hi = b.lo THEN 0
        ELSE least(CAST(floor((p.h - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER), 19) END AS bin
    FROM pairs p JOIN b ON b.request_id = p.request_id
)
SELECT request_id, bin, avg(h) AS lag, avg(semivariance) AS gamma, count(*) AS pairs FROM binned GROUP BY ALL
