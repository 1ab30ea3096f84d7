SELECT start_time_utc, request_name, length(title)::INT AS title_length,
    if(regexp_full_match(title[501:], ' +'), 'trim', 'reject') AS verdict,
    if(verdict = 'trim', title[:500], NULL) AS stored_title
FROM master_plan WHERE length(title) > 500
