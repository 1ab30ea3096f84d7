SELECT altitude, count(*) AS row_count, min(time_stamp) AS first_time, max(time_stamp) AS last_time,
    mid_range(time_stamp) AS mid_time
FROM series GROUP BY altitude
