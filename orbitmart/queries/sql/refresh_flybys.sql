WITH rebuilt AS (
    SELECT year, week, altitude, mid_range(time_stamp) AS nadir
    FROM (FROM grown_series QUALIFY altitude = min(altitude) OVER (PARTITION BY year, week))
    GROUP BY year, week, altitude
)
SELECT r.*, o.altitude AS old_altitude, o.nadir AS old_nadir,
    CASE WHEN o.altitude IS NULL THEN 'new' WHEN r.altitude < o.altitude THEN 'lower'
         WHEN r.nadir <> o.nadir THEN 'moved' ELSE 'same' END AS change
FROM rebuilt r LEFT JOIN weekly_lows o ON r.year = o.year AND r.week = o.week
