-- Monthly statistics of every indicator at every station.
WITH long AS (
    SELECT station_id, year, month, 'tmpf' AS indicator, CAST(tmpf AS DOUBLE) AS v FROM station_minute WHERE tmpf IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'dwpf' AS indicator, CAST(dwpf AS DOUBLE) AS v FROM station_minute WHERE dwpf IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'relh' AS indicator, CAST(relh AS DOUBLE) AS v FROM station_minute WHERE relh IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'drct' AS indicator, CAST(drct AS DOUBLE) AS v FROM station_minute WHERE drct IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'sknt' AS indicator, CAST(sknt AS DOUBLE) AS v FROM station_minute WHERE sknt IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'alti' AS indicator, CAST(alti AS DOUBLE) AS v FROM station_minute WHERE alti IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'vsby' AS indicator, CAST(vsby AS DOUBLE) AS v FROM station_minute WHERE vsby IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'gust' AS indicator, CAST(gust AS DOUBLE) AS v FROM station_minute WHERE gust IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'skyl1' AS indicator, CAST(skyl1 AS DOUBLE) AS v FROM station_minute WHERE skyl1 IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'skyl2' AS indicator, CAST(skyl2 AS DOUBLE) AS v FROM station_minute WHERE skyl2 IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'skyl3' AS indicator, CAST(skyl3 AS DOUBLE) AS v FROM station_minute WHERE skyl3 IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'skyl4' AS indicator, CAST(skyl4 AS DOUBLE) AS v FROM station_minute WHERE skyl4 IS NOT NULL
    UNION ALL SELECT station_id, year, month, 'feel' AS indicator, CAST(feel AS DOUBLE) AS v FROM station_minute WHERE feel IS NOT NULL
)
SELECT station_id, indicator, year, month, count(*) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max, stddev_pop(v) AS std
FROM long GROUP BY ALL
