SELECT *, year(time_stamp)::INT AS year, week(time_stamp)::INT AS week
FROM (
    SELECT target, source, alt_t, mass_per_charge, c1counts, data_reliability,
        sc_vel_t_x, sc_vel_t_y, sc_vel_t_z,
        as_wall_clock(sclk) AS time_stamp,
        as_decimal(alt_t, 10, 3) AS altitude,
        as_decimal(mass_per_charge, 6, 3) AS mass,
        as_integer(c1counts, INT) AS counts
    FROM inms
)
WHERE time_stamp IS NOT NULL
