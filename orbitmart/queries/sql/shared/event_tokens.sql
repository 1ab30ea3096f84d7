SELECT id, token, place FROM all_tokens WHERE origin = 'event'
