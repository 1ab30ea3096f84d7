WITH spans AS (
    SELECT *, epoch_us(earlier_time) AS low, epoch_us(time_stamp) AS high
    FROM points WHERE time_stamp - earlier_time <= INTERVAL 5 MINUTE
)
SELECT target, time_stamp, altitude::DOUBLE AS altitude, false AS interpolated
FROM points WHERE epoch_us(time_stamp) % 10000000 = 0
UNION ALL
SELECT target, make_timestamp(tick),
    earlier_altitude + (altitude - earlier_altitude)::DOUBLE * (tick - low) / (high - low), true
FROM spans, unnest(range(low - low % 10000000, high, 10000000)) AS grid(tick)
WHERE tick > low
