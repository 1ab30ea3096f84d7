SELECT p.*,
    (SELECT id FROM stored_event_types d WHERE d.description = library_definition) AS event_type_id,
    (SELECT id FROM stored_spass_types d WHERE d.description = spass_type) AS spass_type_id,
    (SELECT id FROM stored_targets d WHERE d.description = target) AS target_id,
    (SELECT id FROM stored_teams d WHERE d.description = team) AS team_id,
    (SELECT id FROM stored_requests d WHERE d.description = request_name) AS request_id
FROM timed_plan p
