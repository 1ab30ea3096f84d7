SELECT a.team, a.request_name, a.start_time, a.end_time, count(*) - 1 AS conflicts
FROM activities a JOIN activities b
    ON a.team = b.team AND greatest(a.start_time, b.start_time) < least(a.end_time, b.end_time)
GROUP BY a.activity, a.team, a.request_name, a.start_time, a.end_time
