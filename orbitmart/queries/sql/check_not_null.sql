SELECT if(start_time_utc IS NULL, 'null', 'invalid') AS reason, * EXCLUDE (time_stamp)
FROM timed_plan WHERE time_stamp IS NULL
