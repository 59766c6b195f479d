-- Per hour and indicator: reporting locations and range.
WITH long AS (
    SELECT year, month, day, hour, 'tmpf' AS indicator, CAST(tmpf AS DOUBLE) AS v FROM location_hour WHERE tmpf IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'dwpf' AS indicator, CAST(dwpf AS DOUBLE) AS v FROM location_hour WHERE dwpf IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'relh' AS indicator, CAST(relh AS DOUBLE) AS v FROM location_hour WHERE relh IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'drct' AS indicator, CAST(drct AS DOUBLE) AS v FROM location_hour WHERE drct IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'sknt' AS indicator, CAST(sknt AS DOUBLE) AS v FROM location_hour WHERE sknt IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'alti' AS indicator, CAST(alti AS DOUBLE) AS v FROM location_hour WHERE alti IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'vsby' AS indicator, CAST(vsby AS DOUBLE) AS v FROM location_hour WHERE vsby IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'gust' AS indicator, CAST(gust AS DOUBLE) AS v FROM location_hour WHERE gust IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'skyl1' AS indicator, CAST(skyl1 AS DOUBLE) AS v FROM location_hour WHERE skyl1 IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'skyl2' AS indicator, CAST(skyl2 AS DOUBLE) AS v FROM location_hour WHERE skyl2 IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'skyl3' AS indicator, CAST(skyl3 AS DOUBLE) AS v FROM location_hour WHERE skyl3 IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'skyl4' AS indicator, CAST(skyl4 AS DOUBLE) AS v FROM location_hour WHERE skyl4 IS NOT NULL
    UNION ALL SELECT year, month, day, hour, 'feel' AS indicator, CAST(feel AS DOUBLE) AS v FROM location_hour WHERE feel IS NOT NULL
)
SELECT year, month, day, hour, indicator, count(*) AS points, min(v) AS min, max(v) AS max FROM long GROUP BY ALL
