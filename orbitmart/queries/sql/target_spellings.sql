WITH counted AS (
    SELECT target AS spelling, lower(trim(target, ' ')) AS folded,
        count(*) FILTER (in_plan) AS plan_rows, count(*) FILTER (NOT in_plan) AS telemetry_rows
    FROM (
        SELECT target, true AS in_plan FROM master_plan
        UNION ALL SELECT target, false FROM inms WHERE sclk <> 'sclk'
    )
    WHERE target IS NOT NULL GROUP BY target
)
SELECT spelling, folded,
    first(spelling) OVER (
        PARTITION BY folded ORDER BY plan_rows DESC, telemetry_rows DESC, spelling) AS preferred,
    plan_rows, telemetry_rows
FROM counted
