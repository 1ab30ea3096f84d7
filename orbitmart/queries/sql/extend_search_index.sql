SELECT lexeme, count(*) FILTER (time_stamp < TIMESTAMP '2011-01-01') AS events_before,
    count(*) AS events_after, sum(occurrences)::BIGINT AS occurrences
FROM postings JOIN known_events USING (id) GROUP BY lexeme
