SELECT file_id, feed, status, if(status = 'ok', record_count, NULL) AS record_count, first_ragged
FROM judged_files
