SELECT event_id AS text, as_integer(event_id, BIGINT) AS value FROM cda
