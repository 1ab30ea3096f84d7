SELECT year, week, nadir, altitude,
    count(*) FILTER (time_stamp >= nadir - INTERVAL 30 MINUTE AND time_stamp < nadir) AS inbound,
    count(*) FILTER (time_stamp >= nadir AND time_stamp < nadir + INTERVAL 30 MINUTE) AS outbound,
    count(time_stamp) AS surrounding
FROM weekly_lows LEFT JOIN timed_dust
    ON time_stamp >= nadir - INTERVAL 24 HOUR AND time_stamp < nadir + INTERVAL 24 HOUR
GROUP BY year, week, nadir, altitude
