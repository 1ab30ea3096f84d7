SELECT search_id, id, count(*)::INT AS occurrences, min(first_place) AS first_position
FROM (
    SELECT search_id, id, min(e.place) AS first_place
    FROM search_lexemes s JOIN event_lexemes e USING (lexeme)
    WHERE match_mode = 'phrase'
    GROUP BY search_id, id, word_count, e.place - s.place HAVING count(*) = word_count
)
GROUP BY search_id, id
