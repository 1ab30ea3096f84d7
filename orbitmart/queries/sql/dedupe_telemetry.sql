SELECT time_stamp, target, mass_per_charge, as_integer(data_reliability, INT) AS reliability,
    alt_t, c1counts, count(*) OVER (PARTITION BY time_stamp, target, mass_per_charge) AS copies
FROM timed_readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY time_stamp, target, mass_per_charge ORDER BY reliability, alt_t, c1counts)
