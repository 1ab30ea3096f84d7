SELECT start_time_utc AS text, time_stamp AS value FROM timed_plan
