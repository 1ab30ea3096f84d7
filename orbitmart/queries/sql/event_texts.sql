SELECT id, coalesce(description, '') || ' ' || coalesce(title, '') AS text FROM stored_events
