WITH texts AS MATERIALIZED {{film_text_sync}}, uses AS (
    SELECT film_id, title, word, count(*) AS occurrences,
           count(*) OVER (PARTITION BY word) AS holders,
           if(starts_with(word, 'harbor'), 'harbor*', word) AS term
    FROM (
        SELECT film_id, title,
               unnest(regexp_extract_all(lower(concat_ws(' ', title, description)), '[\pL\pN]+'))
                   AS word
        FROM texts
    )
    GROUP BY film_id, title, word
)
SELECT film_id, title, count(DISTINCT term)::INT AS matched_terms,
       sum(occurrences * log10((SELECT count(*) FROM texts) / holders) ^ 2) AS score
FROM uses
WHERE term IN ('harbor*', 'émigré', 'carousel', 'café')
GROUP BY film_id, title
HAVING bool_or(term = 'harbor*') AND NOT bool_or(term = 'café')
