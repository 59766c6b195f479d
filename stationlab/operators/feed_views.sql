-- DuckDB statement of the feed views that the other statements build on:
-- parsed lines, stored observations and the three last-line-wins layouts.
-- Tables are views named after the Parquet tables of a folder.
WITH
parsed AS (
    SELECT
        ingest_seq,
        station AS station_id,
        TRY_CAST(regexp_extract(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)', 1) AS INTEGER) AS year,
        TRY_CAST(regexp_extract(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)', 2) AS INTEGER) AS month,
        TRY_CAST(regexp_extract(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)', 3) AS INTEGER) AS day,
        TRY_CAST(regexp_extract(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)', 4) AS INTEGER) AS hour,
        TRY_CAST(regexp_extract(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)', 5) AS INTEGER) AS minute,
        CAST(nullif(regexp_extract(lat, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS latitude,
        CAST(nullif(regexp_extract(lon, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS longitude,
        CAST(nullif(regexp_extract(tmpf, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS tmpf,
        CAST(nullif(regexp_extract(dwpf, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS dwpf,
        CAST(nullif(regexp_extract(relh, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS relh,
        CAST(nullif(regexp_extract(drct, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS drct,
        CAST(nullif(regexp_extract(sknt, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS sknt,
        CAST(nullif(regexp_extract(p01i, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS p01i,
        CAST(nullif(regexp_extract(alti, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS alti,
        CAST(nullif(regexp_extract(mslp, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS mslp,
        CAST(nullif(regexp_extract(vsby, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS vsby,
        CAST(nullif(regexp_extract(gust, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS gust,
        CAST(nullif(regexp_extract(skyl1, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS skyl1,
        CAST(nullif(regexp_extract(skyl2, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS skyl2,
        CAST(nullif(regexp_extract(skyl3, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS skyl3,
        CAST(nullif(regexp_extract(skyl4, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS skyl4,
        CAST(nullif(regexp_extract(ice_accretion_1hr, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS ice_accretion_1hr,
        CAST(nullif(regexp_extract(ice_accretion_3hr, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS ice_accretion_3hr,
        CAST(nullif(regexp_extract(ice_accretion_6hr, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS ice_accretion_6hr,
        CAST(nullif(regexp_extract(peak_wind_gust, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS peak_wind_gust,
        CAST(nullif(regexp_extract(peak_wind_drct, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS peak_wind_drct,
        CAST(nullif(regexp_extract(feel, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS feel,
        CASE WHEN skyc1 = 'M' THEN NULL ELSE skyc1 END AS skyc1,
        CASE WHEN skyc2 = 'M' THEN NULL ELSE skyc2 END AS skyc2,
        CASE WHEN skyc3 = 'M' THEN NULL ELSE skyc3 END AS skyc3,
        CASE WHEN skyc4 = 'M' THEN NULL ELSE skyc4 END AS skyc4,
        CASE WHEN wxcodes = 'M' THEN NULL ELSE wxcodes END AS wxcodes,
        CASE WHEN peak_wind_time = 'M' THEN NULL ELSE peak_wind_time END AS peak_wind_time,
        CASE WHEN metar = 'M' THEN NULL ELSE metar END AS metar
    FROM asos_reports
    WHERE coalesce(regexp_matches(valid, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)'), false)
      AND coalesce(regexp_matches(lat, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false)
      AND coalesce(regexp_matches(lon, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false)
),
stored AS (
    SELECT
        ingest_seq, station_id,
        CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude,
        year, month, day, hour, minute,
        CAST(tmpf AS FLOAT) AS tmpf, CAST(dwpf AS FLOAT) AS dwpf, CAST(relh AS FLOAT) AS relh,
        CAST(drct AS FLOAT) AS drct, CAST(sknt AS FLOAT) AS sknt, CAST(alti AS FLOAT) AS alti,
        CAST(vsby AS FLOAT) AS vsby, CAST(gust AS FLOAT) AS gust,
        skyc1, skyc2, skyc3, skyc4,
        CAST(skyl1 AS FLOAT) AS skyl1, CAST(skyl2 AS FLOAT) AS skyl2,
        CAST(skyl3 AS FLOAT) AS skyl3, CAST(skyl4 AS FLOAT) AS skyl4,
        wxcodes, CAST(feel AS FLOAT) AS feel, metar
    FROM parsed
),
station_minute AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (
        PARTITION BY station_id, year, month, day, hour, minute ORDER BY ingest_seq DESC) = 1
),
location_hour AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, hour, latitude, longitude ORDER BY ingest_seq DESC) = 1
),
minute_table AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, hour, minute ORDER BY ingest_seq DESC) = 1
)
