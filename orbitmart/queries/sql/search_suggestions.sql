-- The built-in distance counts bytes, so each pair's letters are first renamed to single bytes.
WITH known AS (
    SELECT token AS suggestion, count(DISTINCT id) AS event_count FROM event_tokens GROUP BY token
), asked AS (
    SELECT DISTINCT id AS search_id, token FROM all_tokens
    WHERE origin = 'search' AND token NOT IN (SELECT suggestion FROM known)
), pairs AS (
    SELECT token, suggestion, event_count, array_to_string(
        [chr(instr(token || suggestion, letter)::INT) FOR letter IN split(token || suggestion, '')],
        '') AS renamed
    FROM (SELECT DISTINCT token FROM asked) JOIN known ON abs(len(token) - len(suggestion)) <= 2
), nearest AS (
    SELECT token, suggestion,
        levenshtein(renamed[:len(token)], renamed[len(token) + 1:])::INT AS distance, event_count
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, event_count DESC,
        suggestion) = 1
)
SELECT search_id, token, suggestion, distance, event_count
FROM asked LEFT JOIN nearest USING (token)
