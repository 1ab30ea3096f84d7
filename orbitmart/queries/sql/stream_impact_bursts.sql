WITH gaps AS (
    SELECT as_integer(counter_number, INT) AS counter, time_stamp,
        time_stamp - lag(time_stamp) OVER (PARTITION BY counter ORDER BY time_stamp) AS gap
    FROM timed_dust
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 10 MINUTE)
            OVER (PARTITION BY counter ORDER BY time_stamp) AS run
    FROM gaps
)
SELECT counter, min(time_stamp) AS start_time, max(time_stamp) AS end_time, count(*) AS impacts
FROM numbered GROUP BY counter, run HAVING count(*) >= 3
