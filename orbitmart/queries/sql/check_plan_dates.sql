SELECT start_time_utc, date, request_name, (typed - time_stamp::DATE)::INT AS days_off
FROM (
    SELECT *, coalesce(
        as_wall_clock(date),
        try_strptime(regexp_replace(trim(date, ' '), '-(\d\d)$', '-20\1'), '%d-%b-%Y')
    )::DATE AS typed
    FROM timed_plan WHERE date IS NOT NULL AND time_stamp IS NOT NULL
)
WHERE days_off IS DISTINCT FROM 0 AND typed IS DISTINCT FROM as_wall_clock(start_time_utc)::DATE
