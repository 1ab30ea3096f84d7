SELECT start_time_utc AS text, time_stamp::DATE AS value FROM timed_plan
