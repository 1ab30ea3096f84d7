SELECT e.*,
    (SELECT d.description FROM stored_event_types d WHERE d.id = event_type_id) AS event_type,
    (SELECT d.description FROM stored_spass_types d WHERE d.id = spass_type_id) AS spass_type,
    (SELECT d.description FROM stored_targets d WHERE d.id = target_id) AS target,
    (SELECT d.description FROM stored_teams d WHERE d.id = team_id) AS team,
    (SELECT d.description FROM stored_requests d WHERE d.id = request_id) AS request
FROM known_events e
