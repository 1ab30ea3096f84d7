SELECT id, id AS stored_id, * EXCLUDE (id), false AS is_new FROM known_events
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_events) + row_number() OVER (
        ORDER BY time_stamp, md5(left(title, 500)), md5(description), event_type_id, spass_type_id,
            target_id, team_id, request_id),
    NULL, time_stamp, left(title, 500), description, event_type_id, spass_type_id, target_id,
    team_id, request_id, true
FROM keyed_plan WHERE time_stamp IS NOT NULL AND coalesce(length(rtrim(title, ' ')), 0) <= 500
