SELECT mid_range(time_stamp) AS nadir, altitude FROM lowest_rows GROUP BY altitude ORDER BY nadir
