WITH statements AS (
    SELECT *, [duration, team, spass_type, target, library_definition, title, description] AS said
    FROM plan_records WHERE request_name IS NOT NULL AND time_stamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_name, time_stamp, received_at
        ORDER BY file_id DESC, record_number DESC,
            duration, team, spass_type, target, library_definition, title, description)
), changes AS (
    SELECT * FROM statements
    QUALIFY said IS DISTINCT FROM lag(said)
        OVER (PARTITION BY request_name, time_stamp ORDER BY received_at NULLS FIRST)
)
SELECT request_name, time_stamp, (row_number() OVER in_order)::INT AS version,
    received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
    duration, team, spass_type, target, library_definition, title, description
FROM changes
WINDOW in_order AS (PARTITION BY request_name, time_stamp ORDER BY received_at NULLS FIRST)
