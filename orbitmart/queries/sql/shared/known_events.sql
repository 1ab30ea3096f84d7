SELECT * REPLACE (make_timestamp(epoch_us(time_stamp)) AS time_stamp) FROM stored_events
