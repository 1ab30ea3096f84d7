SELECT *, as_instant(start_time_utc) AS time_stamp FROM master_plan
