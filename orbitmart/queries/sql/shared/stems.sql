-- Porter's steps in order. A "y" that acts as a consonant is written "Y" until the end.
WITH rules AS (
    SELECT MAP {
        'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
        'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize',
        'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive', 'fulness': 'ful',
        'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'
    } AS second, MAP {
        'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '',
        'ness': ''
    } AS third,
    'al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize' AS fourth
), step_1a AS MATERIALIZED (
    SELECT DISTINCT token, regexp_replace(
        regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g'), '(ss|i)es$|([^s])s$', '\1\2') AS w
    FROM all_tokens
), step_1b AS MATERIALIZED (
    SELECT token, CASE
        WHEN w LIKE '%eed' THEN if(syllables(w[:-4]) > 0, w[:-2], w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN base[-1] = base[-2] AND NOT contains('aeiouylsz', base[-1]) THEN base[:-2]
        WHEN regexp_full_match(base, '[^aeiouy]+[aeiouy][^aeiouywxY]') THEN base || 'e'
        ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM step_1a)
), step_1c AS MATERIALIZED (
    SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b
), step_2 AS MATERIALIZED (
    SELECT token, regexp_extract(s.w, '(' || array_to_string(map_keys(second),
        '|') || ')$') AS tail,
        left(s.w, len(s.w) - len(tail)) AS base,
        if(tail <> '' AND syllables(base) > 0, base || second[tail], s.w) AS w
    FROM step_1c s, rules
), step_3 AS MATERIALIZED (
    SELECT token, regexp_extract(s.w, '(' || array_to_string(map_keys(third), '|') || ')$') AS tail,
        left(s.w, len(s.w) - len(tail)) AS base,
        if(tail <> '' AND syllables(base) > 0, base || third[tail], s.w) AS w
    FROM (SELECT token, w FROM step_2) s, rules
), step_4 AS MATERIALIZED (
    SELECT token, regexp_extract(s.w, '(' || fourth || ')$') AS tail,
        left(s.w, len(s.w) - len(tail)) AS base,
        if(syllables(base) > 1 AND (tail <> 'ion' OR base[-1] IN ('s', 't')), base, s.w) AS w
    FROM (SELECT token, w FROM step_3) s, rules
), step_5a AS MATERIALIZED (
    SELECT token, if(
        w LIKE '%e' AND syllables(w) > 0
            AND NOT regexp_full_match(w, '[^aeiouy]+[aeiouy][^aeiouywxY]e'),
        w[:-2], w) AS w
    FROM step_4
)
SELECT token, CASE WHEN NOT regexp_full_match(token, '[a-z]{3,}') THEN token
    WHEN w LIKE '%ll' AND syllables(w) > 1 THEN lower(w[:-2]) ELSE lower(w) END AS lexeme
FROM step_5a
