-- The first 1000 accepted lines in feed order.
SELECT * FROM stored ORDER BY ingest_seq LIMIT 1000
