-- Minute-table rows in each run's period.
WITH r AS (SELECT * FROM cluster_runs)
SELECT r.run_id, m.year, m.month, m.day, m.hour, m.minute,
    CAST(m.latitude AS DOUBLE) AS latitude, CAST(m.longitude AS DOUBLE) AS longitude
FROM r JOIN minute_table m ON m.year = r.start_year
WHERE r.start_year = r.end_year AND (CASE WHEN r.start_month <> r.end_month THEN m.month BETWEEN r.start_month AND r.end_month
             WHEN r.start_day <> r.end_day THEN m.month = r.start_month AND m.day BETWEEN r.start_day AND r.end_day
             WHEN r.start_hour <> r.end_hour THEN m.month = r.start_month AND m.day = r.start_day
                  AND m.hour BETWEEN r.start_hour AND r.end_hour
             ELSE m.month = r.start_month AND m.day = r.start_day AND m.hour = r.start_hour END)
