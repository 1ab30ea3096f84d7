WITH measured AS (
    SELECT lexeme, id, occurrences::DOUBLE AS tf, count(*) OVER (PARTITION BY lexeme) AS df,
        sum(occurrences) OVER (PARTITION BY id) AS len, (SELECT count(*) FROM stored_events) AS n,
        sum(occurrences) OVER () AS total
    FROM postings
), scored AS (
    SELECT search_id, id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / (total / n)))) AS score
    FROM (SELECT DISTINCT search_id, lexeme FROM search_lexemes) JOIN measured USING (lexeme)
    GROUP BY search_id, id
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
    id, score
FROM scored QUALIFY rank <= 10
