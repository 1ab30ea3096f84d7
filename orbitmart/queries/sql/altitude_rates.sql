SELECT target, time_stamp, altitude, epoch_us(time_stamp) - epoch_us(earlier_time) AS gap_micros,
    if(gap_micros <= 60000000, (altitude - earlier_altitude)::DOUBLE / (gap_micros / 1e6),
    NULL) AS rate
FROM points
