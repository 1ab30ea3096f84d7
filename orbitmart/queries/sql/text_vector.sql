SELECT id, coalesce(string_agg(lexeme || ':' || positions, ' ' ORDER BY lexeme), '') AS search,
    count(lexeme)::INT AS lexeme_count
FROM stored_events LEFT JOIN postings USING (id) GROUP BY id
