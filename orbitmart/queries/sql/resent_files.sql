SELECT file_id, feed, first(file_id) OVER copies AS first_file_id
FROM feed_files WHERE content <> ''
WINDOW copies AS (PARTITION BY feed, content ORDER BY received_at, file_id)
QUALIFY file_id <> first_file_id
