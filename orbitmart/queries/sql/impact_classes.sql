SELECT as_integer(counter_number, INT) AS counter, counter_number, event_id
FROM cda WHERE counter IS NOT NULL OR nullif(counter_number, '** ') IS NULL
