SELECT file_id, f[1] AS start_time_utc, f[7] AS request_name, f[9] AS title, counterparts,
    CASE WHEN EXISTS (
            SELECT 1 FROM (SELECT [*COLUMNS(*)] AS whole FROM master_plan)
            WHERE to_json(whole) = to_json(f)) THEN 'unchanged'
         WHEN counterparts > 0 THEN 'revised' ELSE 'new' END AS status
FROM (
    SELECT *, (SELECT count(*) FROM timed_plan WHERE request_name = f[7] AND time_stamp = instant)
        AS counterparts
    FROM (SELECT *, as_instant(f[1]) AS instant FROM delivered WHERE feed = 'master_plan')
)
