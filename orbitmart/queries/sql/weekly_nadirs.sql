SELECT year, week, altitude, tied_count AS row_count, first_time, last_time, nadir AS mid_time
FROM weekly_lows
