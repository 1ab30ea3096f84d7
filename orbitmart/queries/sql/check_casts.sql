WITH staged AS (
    SELECT 'master_plan' AS feed, 'start_time_utc' AS column_name, start_time_utc AS value
    FROM master_plan
    UNION ALL SELECT 'inms', * FROM (
        UNPIVOT (SELECT sclk, alt_t FROM inms WHERE sclk <> 'sclk') ON COLUMNS(*))
    UNION ALL SELECT 'cda', * FROM (UNPIVOT cda ON COLUMNS(*))
), judged AS (
    SELECT *, CASE
        WHEN column_name IN ('start_time_utc', 'sclk', 'impact_event_time')
            THEN [as_wall_clock(value) IS NULL, false]
        WHEN column_name = 'event_id' THEN [as_integer(value, BIGINT) IS NULL, is_integer(value)]
        WHEN column_name = 'counter_number' AND value <> '** '
            THEN [as_integer(value, INT) IS NULL, is_integer(value)]
        WHEN column_name = 'alt_t' THEN [as_decimal(value, 10, 3) IS NULL, is_number(value)]
        WHEN column_name LIKE '%sun_distance' THEN [as_decimal(value, 6, 4) IS NULL,
            is_number(value)]
        WHEN column_name LIKE '%_distance' THEN [as_decimal(value, 8, 2) IS NULL, is_number(value)]
        WHEN column_name LIKE '%_velocity' THEN [as_decimal(value, 6, 2) IS NULL, is_number(value)]
        WHEN column_name LIKE 'particle_%' THEN [as_decimal(value, 4, 1) IS NULL, is_number(value)]
    END AS is_bad_and_has_form
    FROM staged WHERE value IS NOT NULL
)
SELECT feed, column_name, value, if(is_bad_and_has_form[2], 'overflow', 'malformed') AS reason,
    count(*) AS row_count
FROM judged WHERE is_bad_and_has_form[1] GROUP BY ALL
