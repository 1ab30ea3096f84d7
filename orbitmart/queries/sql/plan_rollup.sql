SELECT (3 - bit_count(grouping(target, team, year)))::INT AS level, target, team, year,
    count(*) AS event_count, count(DISTINCT request_id) AS request_count,
    min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM (SELECT *, year(time_stamp)::INT AS year FROM labelled_events)
GROUP BY ROLLUP (target, team, year) HAVING count(*) > 0
