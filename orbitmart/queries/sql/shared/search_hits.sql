SELECT search_id, match_mode, id, count(DISTINCT lexeme)::INT AS matched
FROM search_lexemes JOIN event_lexemes USING (lexeme)
GROUP BY search_id, match_mode, needed, id
HAVING match_mode = 'any' OR (match_mode = 'all' AND count(DISTINCT lexeme) = needed)
