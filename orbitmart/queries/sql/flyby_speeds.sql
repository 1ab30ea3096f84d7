SELECT year, week, altitude, count(each_speed) AS readings, avg(each_speed) AS speed
FROM (
    SELECT *, sqrt(as_double(sc_vel_t_x) ^ 2 + as_double(sc_vel_t_y) ^ 2
        + as_double(sc_vel_t_z) ^ 2)
        AS each_speed
    FROM lowest_rows
)
GROUP BY year, week, altitude
