SELECT file_id, feed, received_at, record_number, f
FROM judged_files JOIN file_records USING (file_id)
WHERE status = 'ok' AND record_number > 0
