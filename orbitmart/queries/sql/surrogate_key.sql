SELECT row_number() OVER (ORDER BY time_stamp, target NULLS LAST) AS id, time_stamp, target
FROM timed_readings
