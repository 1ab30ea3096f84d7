SELECT DISTINCT * EXCLUDE (file_id, received_at, record_number, instant)
FROM typed_dust WHERE file_id IS NULL
