WITH cells AS (
    SELECT 'master_plan' AS feed, *
    FROM master_plan UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inms', * FROM inms UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cda', * FROM cda UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), all_columns AS (
    SELECT 'master_plan' AS feed, column_name FROM (DESCRIBE master_plan)
    UNION ALL SELECT 'inms', column_name FROM (DESCRIBE inms)
    UNION ALL SELECT 'cda', column_name FROM (DESCRIBE cda)
)
SELECT feed, column_name, count(cells.feed) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
    count(*) FILTER (is_number(value)) AS number_count, max(length(value))::INT AS max_length
FROM all_columns LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name
