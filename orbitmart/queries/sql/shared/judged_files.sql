WITH counted AS (
    SELECT file_id, feed, received_at, length(content) AS size,
        CASE feed WHEN 'master_plan' THEN 10 WHEN 'inms' THEN 76 WHEN 'cda' THEN 15 END AS width
    FROM feed_files
)
SELECT file_id, feed, received_at,
    coalesce(max(record_number), 0) AS record_count,
    min(record_number) FILTER (record_number > 0 AND len(f) <> width) AS first_ragged,
    CASE WHEN width IS NULL THEN 'unknown_feed'
         WHEN size IS NULL THEN 'no_content'
         WHEN size > 0 AND count(f) = 0 THEN 'bad_quoting'
         WHEN first_ragged IS NOT NULL THEN 'ragged'
         ELSE 'ok' END AS status
FROM counted LEFT JOIN file_records USING (file_id)
GROUP BY file_id, feed, received_at, size, width
