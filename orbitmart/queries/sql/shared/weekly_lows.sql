SELECT year, week, altitude, mid_range(time_stamp) AS nadir, sample_count, count(*) AS tied_count,
    min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM lowest_rows
GROUP BY year, week, altitude, sample_count
