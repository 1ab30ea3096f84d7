SELECT * REPLACE (left(title, 500) AS title)
FROM timed_plan
WHERE time_stamp IS NOT NULL AND coalesce(length(rtrim(title, ' ')), 0) <= 500
