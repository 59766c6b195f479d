-- Station-minutes with two or more lines: repeats versus corrections.
WITH g AS (
    SELECT station_id, year, month, day, hour, minute, count(*) AS lines,
        count(DISTINCT (latitude, longitude, tmpf, dwpf, relh, drct, sknt, alti, vsby, gust, skyc1, skyc2, skyc3, skyc4, skyl1, skyl2, skyl3, skyl4, wxcodes, feel, metar)) AS variants, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
    FROM stored GROUP BY station_id, year, month, day, hour, minute HAVING count(*) >= 2
)
SELECT g.station_id, g.year, g.month, g.day, g.hour, g.minute, g.lines, g.variants, g.first_seq, g.last_seq,
    (f.latitude IS DISTINCT FROM l.latitude OR f.longitude IS DISTINCT FROM l.longitude OR f.tmpf IS DISTINCT FROM l.tmpf OR f.dwpf IS DISTINCT FROM l.dwpf OR f.relh IS DISTINCT FROM l.relh OR f.drct IS DISTINCT FROM l.drct OR f.sknt IS DISTINCT FROM l.sknt OR f.alti IS DISTINCT FROM l.alti OR f.vsby IS DISTINCT FROM l.vsby OR f.gust IS DISTINCT FROM l.gust OR f.skyc1 IS DISTINCT FROM l.skyc1 OR f.skyc2 IS DISTINCT FROM l.skyc2 OR f.skyc3 IS DISTINCT FROM l.skyc3 OR f.skyc4 IS DISTINCT FROM l.skyc4 OR f.skyl1 IS DISTINCT FROM l.skyl1 OR f.skyl2 IS DISTINCT FROM l.skyl2 OR f.skyl3 IS DISTINCT FROM l.skyl3 OR f.skyl4 IS DISTINCT FROM l.skyl4 OR f.wxcodes IS DISTINCT FROM l.wxcodes OR f.feel IS DISTINCT FROM l.feel OR f.metar IS DISTINCT FROM l.metar) AS changed
FROM g JOIN stored f ON f.ingest_seq = g.first_seq JOIN stored l ON l.ingest_seq = g.last_seq
