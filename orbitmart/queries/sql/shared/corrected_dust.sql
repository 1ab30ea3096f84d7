WITH winners AS (
    SELECT * FROM typed_dust WHERE file_id IS NOT NULL AND id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, file_id DESC, record_number DESC)
)
SELECT * EXCLUDE (received_at, record_number, instant) FROM (
    SELECT * FROM winners
    UNION ALL SELECT * FROM typed_dust t ANTI JOIN winners USING (id) WHERE t.file_id IS NULL
)
