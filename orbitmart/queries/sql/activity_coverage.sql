SELECT start_time, end_time, a.target, request_name, count(altitude) AS sample_count,
    min(altitude) AS lowest_altitude
FROM activities a LEFT JOIN samples s
    ON lower(trim(a.target, ' ')) = lower(trim(s.target, ' '))
    AND time_stamp >= start_time AND time_stamp < end_time
GROUP BY activity, start_time, end_time, a.target, request_name
