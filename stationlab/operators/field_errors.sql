-- Numeric fields of accepted lines that are neither 'M' nor a decimal number.
WITH acc AS (
    SELECT * FROM asos_reports
    WHERE coalesce(regexp_matches(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)'), false)
      AND coalesce(regexp_matches(lat, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false)
      AND coalesce(regexp_matches(lon, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false)
),
cells AS (
    SELECT ingest_seq, unnest([
        {'field': 'tmpf', 'raw': tmpf},
        {'field': 'dwpf', 'raw': dwpf},
        {'field': 'relh', 'raw': relh},
        {'field': 'drct', 'raw': drct},
        {'field': 'sknt', 'raw': sknt},
        {'field': 'p01i', 'raw': p01i},
        {'field': 'alti', 'raw': alti},
        {'field': 'mslp', 'raw': mslp},
        {'field': 'vsby', 'raw': vsby},
        {'field': 'gust', 'raw': gust},
        {'field': 'skyl1', 'raw': skyl1},
        {'field': 'skyl2', 'raw': skyl2},
        {'field': 'skyl3', 'raw': skyl3},
        {'field': 'skyl4', 'raw': skyl4},
        {'field': 'ice_accretion_1hr', 'raw': ice_accretion_1hr},
        {'field': 'ice_accretion_3hr', 'raw': ice_accretion_3hr},
        {'field': 'ice_accretion_6hr', 'raw': ice_accretion_6hr},
        {'field': 'peak_wind_gust', 'raw': peak_wind_gust},
        {'field': 'peak_wind_drct', 'raw': peak_wind_drct},
        {'field': 'feel', 'raw': feel}
    ]) AS f
    FROM acc
)
SELECT ingest_seq, f.field AS field, f.raw AS raw
FROM cells
WHERE (f.raw IS NULL OR f.raw <> 'M') AND NOT coalesce(regexp_matches(f.raw, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false)
