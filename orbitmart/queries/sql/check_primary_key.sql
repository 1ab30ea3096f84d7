SELECT if(id IS NULL, 'missing', 'repeated') AS violation, id, count(*) AS row_count,
    count(DISTINCT whole) AS distinct_rows
FROM (SELECT as_integer(event_id, BIGINT) AS id, cda AS whole FROM cda)
GROUP BY id HAVING id IS NULL OR count(*) > 1
