SELECT id, time_stamp, title, event_type, spass_type, target, team, request FROM star_events
