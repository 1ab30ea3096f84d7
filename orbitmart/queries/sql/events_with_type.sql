SELECT e.id, t.description AS event_type
FROM stored_events e JOIN stored_event_types t ON t.id = event_type_id
