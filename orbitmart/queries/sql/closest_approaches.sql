SELECT nadir AS time_stamp, altitude, 'E-' || (row_number() OVER in_order - 1) AS name,
    NULL::TIMESTAMP AS start_time, NULL::TIMESTAMP AS end_time, row_number() OVER in_order AS id
FROM weekly_lows WINDOW in_order AS (ORDER BY nadir, altitude)
