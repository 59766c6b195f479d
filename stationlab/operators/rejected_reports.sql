-- Lines that are not accepted, with the first failing rule.
SELECT ingest_seq, source_file, station, valid,
    CASE WHEN NOT coalesce(regexp_matches(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)'), false) THEN 'bad_valid'
         ELSE 'bad_coordinates' END AS reason
FROM asos_reports
WHERE NOT (coalesce(regexp_matches(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)'), false)
    AND coalesce(regexp_matches(lat, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false)
    AND coalesce(regexp_matches(lon, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false))
