WITH found AS (
    SELECT DISTINCT search_id, id, needed, lexeme, e.place
    FROM search_lexemes s JOIN event_lexemes e USING (lexeme) WHERE match_mode = 'all'
), next_of_each AS (
    SELECT search_id, id, needed, a.place AS first_position, min(b.place) AS place
    FROM found a JOIN found b USING (search_id, id, needed)
    WHERE b.place >= a.place GROUP BY search_id, id, needed, a.place, b.lexeme
), shortest AS (
    SELECT search_id, id, first_position, max(place) AS last_position
    FROM next_of_each GROUP BY search_id, id, needed, first_position HAVING count(*) = needed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY search_id, id ORDER BY last_position - first_position, first_position)
)
SELECT shortest.*,
    array_to_string(tokens_of(description, title)[first_position:last_position], ' ') AS excerpt
FROM shortest JOIN stored_events USING (id)
