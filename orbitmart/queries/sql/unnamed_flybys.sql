SELECT nadir, altitude, NULL::VARCHAR AS name, NULL::TIMESTAMP AS start_time,
    NULL::TIMESTAMP AS end_time
FROM weekly_lows
