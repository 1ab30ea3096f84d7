SELECT lexeme, id, count(*)::INT AS occurrences, string_agg(place, ',' ORDER BY place) AS positions
FROM event_lexemes
GROUP BY lexeme, id
