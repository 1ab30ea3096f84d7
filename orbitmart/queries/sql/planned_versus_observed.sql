SELECT lower(trim(spelling, ' ')) AS target, time_stamp::DATE AS date,
    count(*) FILTER (in_plan) AS planned, count(*) FILTER (NOT in_plan) AS observed,
    CASE WHEN observed = 0 THEN 'planned_only' WHEN planned = 0 THEN 'observed_only'
         ELSE 'both' END AS status
FROM (
    SELECT target AS spelling, time_stamp, true AS in_plan FROM timed_plan
    UNION ALL SELECT target, time_stamp, false FROM timed_readings
)
WHERE spelling IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2
