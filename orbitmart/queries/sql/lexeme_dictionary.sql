SELECT token, lexeme, count(*) AS occurrences
FROM event_tokens JOIN stems USING (token) GROUP BY token, lexeme
