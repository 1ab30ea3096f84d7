-- Only nulls are counted, so 1 stands in for generated values that are never null.
WITH readings AS (
    FROM inms WHERE sclk <> 'sclk'
), impacts AS (
    SELECT 1 AS impact_key, * EXCLUDE (file_id, received_at, record_number, instant)
    FROM typed_dust WHERE file_id IS NULL
), facts AS (
    SELECT * EXCLUDE (event_type, spass_type, target, team, request) FROM star_events
), timeline AS (
    SELECT id, title, description, time_stamp, 1 AS date, event_type AS event, 1 AS search
    FROM star_events WHERE target = 'Enceladus' AND event_type IS NOT NULL
), altitudes AS (
    SELECT time_stamp, year, week, altitude FROM series
), approaches AS (
    SELECT nadir AS time_stamp, altitude, 1 AS name, NULL AS start_time, NULL AS end_time, 1 AS id
    FROM weekly_lows
)
FROM null_counts('import.master_plan', master_plan)
UNION ALL FROM null_counts('import.inms', readings)
UNION ALL FROM null_counts('import.cda', cda)
UNION ALL FROM null_counts('cda.impacts', impacts)
UNION ALL FROM null_counts('plan_events', facts)
UNION ALL FROM null_counts('enceladus_events', timeline)
UNION ALL FROM null_counts('flyby_altitudes', altitudes)
UNION ALL FROM null_counts('flybys', approaches)
UNION ALL
SELECT name, unnest(['description', 'id']), count(dimension),
    unnest([count(dimension) - count(description), 0])
FROM unnest(['event_types', 'requests', 'spass_types', 'targets', 'teams']) AS t(name)
LEFT JOIN plan_labels ON dimension = name
GROUP BY name
