WITH numbered AS (
    SELECT time_stamp,
        count(*) FILTER (earlier_time IS NULL OR time_stamp - earlier_time > INTERVAL 30 MINUTE)
            OVER (ORDER BY time_stamp) AS pass
    FROM points WHERE target = 'ENCELADUS'
)
SELECT year, week, nadir AS time_stamp, altitude, start_time, end_time
FROM weekly_lows
JOIN (SELECT min(time_stamp) AS start_time, max(time_stamp) AS end_time FROM numbered GROUP BY pass)
    ON first_time BETWEEN start_time AND end_time
