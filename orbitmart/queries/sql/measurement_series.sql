SELECT time_stamp, year, week, altitude FROM series
