-- Accepted lines on the 27 stored columns.
SELECT * FROM stored
