WITH late AS (
    SELECT as_wall_clock(f[1]) AS time_stamp, as_decimal(f[43], 10, 3) AS altitude
    FROM delivered WHERE feed = 'inms' AND f[3] = 'ENCELADUS'
)
SELECT time_stamp, altitude, year, week, false AS is_late FROM series
UNION ALL
SELECT *, year(time_stamp)::INT, week(time_stamp)::INT, true FROM late
WHERE time_stamp IS NOT NULL AND altitude IS NOT NULL
