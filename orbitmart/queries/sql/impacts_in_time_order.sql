SELECT row_number() OVER (ORDER BY instant NULLS LAST, event_id NULLS LAST) AS position, *
FROM (SELECT as_instant(impact_event_time) AS instant, event_id FROM cda)
