WITH texts AS (
    SELECT 'before' AS stage, film_id, title, description FROM films
    UNION ALL
    SELECT 'after', film_id, title, description FROM {{film_text_sync}}
), fields AS (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (
        SELECT stage, film_id, title, unnest([true, false]) AS is_title,
               unnest([title, description]) AS text
        FROM texts
    )
), phrases AS (
    SELECT phrase, regexp_extract_all(lower(phrase), '[\pL\pN]+') AS terms
    FROM unnest(['near the harbor', 'the café', 'Lantern-lit cut', 'Part II', 'carousel']) t(phrase)
), counted AS (
    SELECT *, len(list_filter(range(len(words)), lambda n: words[n + 1 : n + len(terms)] = terms))
                  AS hits
    FROM fields JOIN phrases ON list_has_all(words, terms)
)
SELECT stage, phrase, film_id, title, sum(if(is_title, hits, 0))::BIGINT AS title_hits,
       sum(if(is_title, 0, hits))::BIGINT AS description_hits
FROM counted
WHERE hits > 0
GROUP BY stage, phrase, film_id, title
