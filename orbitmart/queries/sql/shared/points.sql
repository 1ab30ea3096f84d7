SELECT target, time_stamp, min(altitude) AS altitude,
    lag(time_stamp) OVER in_order AS earlier_time,
    lag(min(altitude)) OVER in_order AS earlier_altitude
FROM samples
GROUP BY target, time_stamp
WINDOW in_order AS (PARTITION BY target ORDER BY time_stamp)
