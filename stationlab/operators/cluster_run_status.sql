-- Status of every clustering run.
WITH runs AS (
    SELECT r.*, list_transform(indicators, lambda x: CASE WHEN lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) IN ('tmpf', 'dwpf', 'relh', 'drct', 'sknt', 'alti', 'vsby', 'gust', 'skyl1', 'skyl2', 'skyl3', 'skyl4', 'feel') THEN lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) END) AS names FROM cluster_runs r
),
seedfacts AS (
    SELECT run_id, count(*) AS srows, count(DISTINCT cluster_id) AS sids, min(cluster_id) AS smin,
        max(cluster_id) AS smax, min(len(seed)) AS dmin, max(len(seed)) AS dmax
    FROM cluster_seeds GROUP BY run_id
),
checked AS (
    SELECT r.*,
        CASE WHEN r.start_year <> r.end_year THEN 'bad_period'
             WHEN r.k < 1 THEN 'bad_k'
             WHEN len(r.indicators) = 0 OR list_count(r.names) <> len(r.names)
                  OR len(list_distinct(r.names)) <> len(r.names) THEN 'bad_indicators'
             WHEN NOT coalesce(s.srows = r.k AND s.sids = r.k AND s.smin = 0 AND s.smax = r.k - 1
                  AND s.dmin = len(r.indicators) AND s.dmax = len(r.indicators), false) THEN 'bad_seeds'
        END AS pre
    FROM runs r LEFT JOIN seedfacts s ON s.run_id = r.run_id
),
obs AS (
    SELECT r.run_id, r.k, r.names, r.indicators, r.pre, r.lat_min, r.lat_max, r.lon_min, r.lon_max,
        m.year, m.month, m.day, m.hour, m.minute, m.latitude, m.longitude,
        list_transform(r.names, lambda x: CASE x WHEN 'tmpf' THEN CAST(m.tmpf AS DOUBLE) WHEN 'dwpf' THEN CAST(m.dwpf AS DOUBLE) WHEN 'relh' THEN CAST(m.relh AS DOUBLE) WHEN 'drct' THEN CAST(m.drct AS DOUBLE) WHEN 'sknt' THEN CAST(m.sknt AS DOUBLE) WHEN 'alti' THEN CAST(m.alti AS DOUBLE) WHEN 'vsby' THEN CAST(m.vsby AS DOUBLE) WHEN 'gust' THEN CAST(m.gust AS DOUBLE) WHEN 'skyl1' THEN CAST(m.skyl1 AS DOUBLE) WHEN 'skyl2' THEN CAST(m.skyl2 AS DOUBLE) WHEN 'skyl3' THEN CAST(m.skyl3 AS DOUBLE) WHEN 'skyl4' THEN CAST(m.skyl4 AS DOUBLE) WHEN 'feel' THEN CAST(m.feel AS DOUBLE) END) AS features
    FROM checked r JOIN minute_table m ON m.year = r.start_year
    WHERE r.start_year = r.end_year AND (CASE WHEN r.start_month <> r.end_month THEN m.month BETWEEN r.start_month AND r.end_month
             WHEN r.start_day <> r.end_day THEN m.month = r.start_month AND m.day BETWEEN r.start_day AND r.end_day
             WHEN r.start_hour <> r.end_hour THEN m.month = r.start_month AND m.day = r.start_day
                  AND m.hour BETWEEN r.start_hour AND r.end_hour
             ELSE m.month = r.start_month AND m.day = r.start_day AND m.hour = r.start_hour END)
),
cands AS (
    SELECT * FROM obs
    WHERE (pre IS NULL OR pre = 'bad_seeds')
      AND CAST(latitude AS DOUBLE) BETWEEN lat_min AND lat_max
      AND CAST(longitude AS DOUBLE) BETWEEN lon_min AND lon_max
      AND list_count(features) = len(features)
),
cnt AS (SELECT run_id, count(*) AS n FROM cands GROUP BY run_id),
status AS (
    SELECT c.run_id, c.k, c.indicators,
        CASE WHEN c.pre IS NOT NULL THEN c.pre WHEN coalesce(n.n, 0) < c.k THEN 'too_few_rows' ELSE 'ok' END AS status,
        CASE WHEN c.pre IN ('bad_period', 'bad_k', 'bad_indicators') THEN NULL ELSE coalesce(n.n, 0) END AS rows
    FROM checked c LEFT JOIN cnt n ON n.run_id = c.run_id
),
training AS (
    SELECT c.run_id, c.year, c.month, c.day, c.hour, c.minute, c.features FROM cands c
    JOIN status s ON s.run_id = c.run_id WHERE s.status = 'ok'
),
seeds AS (
    SELECT s.run_id, s.cluster_id, s.seed FROM cluster_seeds s JOIN status t ON t.run_id = s.run_id WHERE t.status = 'ok'
),
nearest AS (
    SELECT t.run_id, t.year, t.month, t.day, t.hour, t.minute, t.features,
        arg_min(s.cluster_id, (list_distance(t.features, s.seed), s.cluster_id)) AS cluster_id,
        min(list_distance(t.features, s.seed)) AS distance
    FROM training t JOIN seeds s ON s.run_id = t.run_id
    GROUP BY ALL
),
elem AS (
    SELECT run_id, cluster_id, i, avg(features[i]) AS v, count(*) AS n
    FROM nearest, range(1, len(features) + 1) AS g(i)
    GROUP BY ALL
),
first AS (
    SELECT s.run_id, s.cluster_id, coalesce(max(e.n), 0) AS n,
        CASE WHEN max(e.n) IS NULL THEN s.seed ELSE list(e.v ORDER BY e.i) FILTER (WHERE e.v IS NOT NULL) END AS centre, s.seed
    FROM seeds s LEFT JOIN elem e ON e.run_id = s.run_id AND e.cluster_id = s.cluster_id
    GROUP BY s.run_id, s.cluster_id, s.seed
)
SELECT run_id, status, rows FROM status
