WITH covered AS (
    SELECT 'master_plan' AS relation, time_stamp FROM timed_plan
    UNION ALL SELECT 'inms', time_stamp FROM timed_readings
    UNION ALL SELECT 'cda', time_stamp FROM timed_dust
    UNION ALL SELECT 'flyby_altitudes', time_stamp FROM series
    UNION ALL SELECT unnest(['master_plan', 'inms', 'cda', 'flyby_altitudes']), NULL
)
SELECT relation, count(time_stamp) AS row_count, min(time_stamp) AS first_time,
    max(time_stamp) AS last_time, mid_range(time_stamp) AS mid_time
FROM covered GROUP BY relation
