SELECT search_id, start_time_utc, request_name, title
FROM (
    SELECT search_id, id
    FROM all_tokens JOIN stems USING (token) JOIN search_lexemes USING (lexeme)
    WHERE origin = 'plan' AND match_mode = 'all'
    GROUP BY search_id, id, needed HAVING count(DISTINCT lexeme) = needed
) JOIN numbered_plan USING (id)
