SELECT id, time_stamp, title, event_type, spass_type, target, team, request
FROM labelled_events WHERE event_type_id IN (SELECT id FROM stored_event_types)
