WITH stored AS (
    SELECT 'event_types' AS dimension, description, id FROM stored_event_types
    UNION ALL SELECT 'requests', description, id FROM stored_requests
    UNION ALL SELECT 'spass_types', description, id FROM stored_spass_types
    UNION ALL SELECT 'targets', description, id FROM stored_targets
    UNION ALL SELECT 'teams', description, id FROM stored_teams
)
SELECT *, id AS stored_id, false AS is_new FROM stored
UNION ALL
SELECT *, (SELECT coalesce(max(id), 0) FROM stored WHERE dimension = added.dimension)
    + row_number() OVER (PARTITION BY dimension ORDER BY description NULLS LAST), NULL, true
FROM (SELECT * FROM plan_labels EXCEPT SELECT dimension, description FROM stored) added
