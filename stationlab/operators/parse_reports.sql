-- Typed observations of the accepted lines.
SELECT ingest_seq, station_id, year, month, day, hour, minute, latitude, longitude,
    tmpf, dwpf, relh, drct, sknt, p01i, alti, mslp, vsby, gust, skyl1, skyl2, skyl3, skyl4, ice_accretion_1hr, ice_accretion_3hr, ice_accretion_6hr, peak_wind_gust, peak_wind_drct, feel,
    skyc1, skyc2, skyc3, skyc4, wxcodes, peak_wind_time, metar
FROM parsed
