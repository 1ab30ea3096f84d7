SELECT 'event_types' AS dimension, d.id, d.description
FROM stored_event_types d ANTI JOIN stored_events ON d.id = event_type_id
UNION ALL SELECT 'spass_types', d.id, d.description
FROM stored_spass_types d ANTI JOIN stored_events ON d.id = spass_type_id
UNION ALL SELECT 'targets', d.id, d.description
FROM stored_targets d ANTI JOIN stored_events ON d.id = target_id
UNION ALL SELECT 'teams', d.id, d.description
FROM stored_teams d ANTI JOIN stored_events ON d.id = team_id
UNION ALL SELECT 'requests', d.id, d.description
FROM stored_requests d ANTI JOIN stored_events ON d.id = request_id
