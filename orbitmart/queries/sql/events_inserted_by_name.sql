SELECT * EXCLUDE (event_type, spass_type, target, team, request) FROM star_events
