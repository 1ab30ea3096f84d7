SELECT start_time_utc, title, event_type_id, spass_type_id, target_id, team_id, request_id,
    (list_count([library_definition, spass_type, target, team, request_name])
        - list_count([event_type_id, spass_type_id, target_id, team_id, request_id])
    )::INT AS unknown_labels
FROM keyed_plan
