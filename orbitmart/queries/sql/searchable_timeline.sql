WITH listed AS (
    SELECT row_number()
            OVER (ORDER BY time_stamp, md5(title), md5(description), library_definition) AS id,
        title, description, time_stamp, time_stamp::DATE AS date, library_definition AS event
    FROM accepted_plan WHERE target = 'Enceladus' AND library_definition IS NOT NULL
), entries AS (
    SELECT id, lexeme, lexeme || ':' || string_agg(place, ',' ORDER BY place) AS entry
    FROM (
        SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT id, tokens_of(description, title) AS tokens FROM listed)
    ) JOIN stems USING (token)
    GROUP BY id, lexeme
)
SELECT *, (SELECT coalesce(string_agg(entry, ' ' ORDER BY lexeme), '') FROM entries WHERE id = l.id)
    AS search
FROM listed l
