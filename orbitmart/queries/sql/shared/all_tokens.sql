WITH texts AS (
    SELECT 'event' AS origin, id, tokens_of(description, title) AS tokens FROM stored_events
    UNION ALL SELECT 'search', search_id, tokens_of(terms, NULL) FROM saved_searches
    UNION ALL SELECT 'plan', id, tokens_of(description, title) FROM numbered_plan
)
SELECT * FROM (
    SELECT origin, id, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS place
    FROM texts
)
WHERE token NOT IN (SELECT word FROM stop_words)
