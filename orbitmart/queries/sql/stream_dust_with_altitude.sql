SELECT *, (SELECT count(*) FROM timed_dust WHERE date_trunc('minute', time_stamp) = minute_start)
    AS impacts
FROM (
    SELECT target, date_trunc('minute', time_stamp) AS minute_start, count(*) AS sample_count,
        min(altitude) AS lowest_altitude
    FROM samples GROUP BY 1, 2
)
