SELECT row_number() OVER () AS activity, team, target, request_name, time_stamp AS start_time,
    time_stamp + replace(trim(duration, ' '), 'T', ' days ')::INTERVAL AS end_time
FROM timed_plan
WHERE time_stamp IS NOT NULL
    AND regexp_full_match(duration, ' *\d{3}T([01]\d|2[0-3])(:[0-5]\d){2} *')
