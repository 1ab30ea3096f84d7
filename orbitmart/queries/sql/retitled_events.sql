SELECT * REPLACE (if(title <> '', title, 'Event ' || id) AS title) FROM known_events
