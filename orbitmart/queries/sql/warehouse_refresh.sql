WITH facts AS (
    SELECT * FROM plan_records
    WHERE time_stamp IS NOT NULL AND coalesce(length(rtrim(title, ' ')), 0) <= 500
), lows AS (
    SELECT is_new, year, week, altitude, mid_range(time_stamp) AS nadir
    FROM (
        FROM grown_series, unnest([false, true]) AS t(is_new) WHERE is_new OR NOT is_late
        QUALIFY altitude = min(altitude) OVER (PARTITION BY is_new, year, week))
    GROUP BY is_new, year, week, altitude
), labels AS (
    SELECT unnest(['event_types', 'requests', 'spass_types', 'targets', 'teams']) AS name,
        unnest([library_definition, request_name, spass_type, target, team]) AS label, file_id
    FROM plan_records
), stored(relation, was_there, is_there, replaced, measure) AS (
    SELECT 'import_master_plan', file_id IS NULL, true, false, NULL FROM plan_records
    UNION ALL SELECT 'import_inms', true, true, false, NULL FROM inms WHERE sclk <> 'sclk'
    UNION ALL SELECT 'import_cda', true, true, false, NULL FROM cda
    UNION ALL SELECT 'import_' || feed, false, true, false, NULL FROM delivered
        WHERE feed = 'cda' OR feed = 'inms' AND f[1] <> 'sclk'
    UNION ALL SELECT name, bool_or(file_id IS NULL), true, false, NULL FROM labels
        GROUP BY name, label
    UNION ALL SELECT 'plan_events', file_id IS NULL, true, false, NULL FROM facts
    UNION ALL SELECT 'enceladus_events', file_id IS NULL, true, false, NULL FROM facts
        WHERE target = 'Enceladus' AND library_definition IS NOT NULL
    UNION ALL SELECT 'flyby_altitudes', NOT is_late, true, false, altitude FROM grown_series
    UNION ALL SELECT 'flybys', NOT is_new, is_new,
        NOT is_new AND count(*) OVER (PARTITION BY year, week, altitude, nadir) = 1, altitude
        FROM lows
    UNION ALL SELECT 'impacts', false, true, false, particle_mass FROM corrected_dust
    UNION ALL SELECT 'impacts', true, false,
        id IN (SELECT id FROM corrected_dust WHERE file_id IS NOT NULL), NULL
        FROM typed_dust WHERE file_id IS NULL
)
SELECT relation, count(*) FILTER (was_there) AS rows_before,
    count(*) FILTER (is_there) AS rows_after,
    count(*) FILTER (replaced) AS rows_replaced,
    (sum(measure) FILTER (is_there))::DECIMAL(38, 3) AS control_total
FROM unnest([
    'import_master_plan', 'import_inms', 'import_cda', 'event_types', 'requests', 'spass_types',
    'targets', 'teams', 'plan_events', 'enceladus_events', 'flyby_altitudes', 'flybys', 'impacts'
]) AS t(relation) LEFT JOIN stored USING (relation)
GROUP BY relation
