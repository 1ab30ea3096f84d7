SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS date,
    count(*) FILTER (status = 'ok') AS files_loaded,
    count(*) FILTER (status <> 'ok') AS files_rejected,
    sum(if(status = 'ok', record_count, 0))::BIGINT AS rows_staged
FROM judged_files GROUP BY 1, 2
