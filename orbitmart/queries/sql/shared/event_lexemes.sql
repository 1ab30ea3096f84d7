SELECT id, lexeme, place FROM event_tokens JOIN stems USING (token)
