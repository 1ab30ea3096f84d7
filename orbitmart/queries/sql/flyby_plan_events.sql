SELECT year, week, nadir, time_stamp, team, title,
    epoch_us(time_stamp) - epoch_us(nadir) AS offset_micros
FROM weekly_lows LEFT JOIN timed_plan
    ON target = 'Enceladus' AND abs(epoch_us(time_stamp) - epoch_us(nadir)) <= 86400000000
