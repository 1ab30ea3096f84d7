WITH members AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY description NULLS LAST) AS id
    FROM plan_labels
)
SELECT row_number() OVER (
        ORDER BY time_stamp, md5(title), md5(p.description), e.id, s.id, t.id, m.id, r.id) AS id,
    time_stamp, title, p.description, e.id AS event_type_id, s.id AS spass_type_id,
    t.id AS target_id, m.id AS team_id, r.id AS request_id,
    library_definition AS event_type, spass_type, target, team, request_name AS request
FROM accepted_plan p
LEFT JOIN members e ON e.dimension = 'event_types' AND e.description = library_definition
LEFT JOIN members s ON s.dimension = 'spass_types' AND s.description = spass_type
LEFT JOIN members t ON t.dimension = 'targets' AND t.description = target
LEFT JOIN members m ON m.dimension = 'teams' AND m.description = team
LEFT JOIN members r ON r.dimension = 'requests' AND r.description = request_name
