WITH plans AS (
    SELECT 'first' AS build, start_time_utc, team, spass_type, target, request_name,
        library_definition, title
    FROM master_plan
    UNION ALL
    SELECT 'later', f[1], f[4], f[5], f[6], f[7], f[8], f[9]
    FROM delivered WHERE feed = 'master_plan'
), stored AS (
    SELECT build, 'import_master_plan' AS relation FROM plans
    UNION ALL SELECT build, 'event_types' FROM plans GROUP BY build, library_definition
    UNION ALL SELECT build, 'requests' FROM plans GROUP BY build, request_name
    UNION ALL SELECT build, 'spass_types' FROM plans GROUP BY build, spass_type
    UNION ALL SELECT build, 'targets' FROM plans GROUP BY build, target
    UNION ALL SELECT build, 'teams' FROM plans GROUP BY build, team
    UNION ALL SELECT build, 'plan_events' FROM plans
    WHERE as_wall_clock(start_time_utc) IS NOT NULL
        AND coalesce(length(rtrim(title, ' ')), 0) <= 500
)
SELECT relation, count(*) FILTER (build = 'first') AS rows_first,
    count(*) FILTER (build = 'later') AS rows_rebuilt, rows_rebuilt AS rows_rerun
FROM unnest(['import_master_plan', 'event_types', 'requests', 'spass_types', 'targets', 'teams',
    'plan_events']) AS t(relation)
LEFT JOIN stored USING (relation)
GROUP BY relation
