SELECT * FROM (SELECT *, as_wall_clock(impact_event_time) AS time_stamp FROM cda)
WHERE time_stamp IS NOT NULL
