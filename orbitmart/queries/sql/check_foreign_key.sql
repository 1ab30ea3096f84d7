SELECT * FROM (
    SELECT e.id, 'event_type_id' AS column_name, event_type_id AS missing_id
    FROM stored_events e ANTI JOIN stored_event_types d ON d.id = event_type_id
    UNION ALL SELECT e.id, 'spass_type_id', spass_type_id
    FROM stored_events e ANTI JOIN stored_spass_types d ON d.id = spass_type_id
    UNION ALL SELECT e.id, 'target_id', target_id
    FROM stored_events e ANTI JOIN stored_targets d ON d.id = target_id
    UNION ALL SELECT e.id, 'team_id', team_id
    FROM stored_events e ANTI JOIN stored_teams d ON d.id = team_id
    UNION ALL SELECT e.id, 'request_id', request_id
    FROM stored_events e ANTI JOIN stored_requests d ON d.id = request_id
)
WHERE missing_id IS NOT NULL
