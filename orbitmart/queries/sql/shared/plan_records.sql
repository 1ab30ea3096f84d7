SELECT *, as_instant(start_time_utc) AS time_stamp FROM (
    SELECT NULL AS file_id, NULL AS received_at, NULL AS record_number, * FROM master_plan
    UNION ALL
    SELECT file_id, make_timestamp(epoch_us(received_at)), record_number,
        f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10]
    FROM delivered WHERE feed = 'master_plan'
)
