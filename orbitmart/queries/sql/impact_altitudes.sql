WITH best AS (
    SELECT time_stamp AS sample_time, target, altitude FROM samples
    QUALIFY row_number() OVER (PARTITION BY time_stamp ORDER BY altitude, target) = 1
), latest AS (
    SELECT event_id, time_stamp, sample_time AS found
    FROM timed_dust ASOF LEFT JOIN best ON sample_time <= time_stamp
)
SELECT event_id, time_stamp, best.*
FROM latest LEFT JOIN best ON sample_time = if(time_stamp - found <= INTERVAL 60 SECOND, found,
    NULL)
