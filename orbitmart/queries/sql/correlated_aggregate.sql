SELECT id, year(e.time_stamp)::INT AS year, week(e.time_stamp)::INT AS week,
    min(altitude) AS lowest_altitude, min(s.time_stamp) AS first_time,
    max(s.time_stamp) AS last_time
FROM known_events e LEFT JOIN series s ON s.year = year(e.time_stamp)
    AND s.week = week(e.time_stamp)
GROUP BY id, e.time_stamp
