SELECT row_number() OVER (ORDER BY nadir, altitude) AS id, 'E-' || (id - 1) AS name,
    nadir AS time_stamp
FROM weekly_lows
