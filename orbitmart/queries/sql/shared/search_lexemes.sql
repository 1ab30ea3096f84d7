SELECT search_id, match_mode, lexeme, place,
    count(DISTINCT lexeme) OVER (PARTITION BY search_id) AS needed,
    count(*) OVER (PARTITION BY search_id) AS word_count
FROM all_tokens JOIN stems USING (token) JOIN saved_searches ON search_id = id
WHERE origin = 'search'
