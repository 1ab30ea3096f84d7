SELECT altitude, year, week, mid_range(time_stamp) AS low_time
FROM series GROUP BY altitude, year, week
