-- How often each of the default search terms occurs in each film that holds it.
SELECT film_id, title, term, count(*) AS occurrences
FROM (
    SELECT film_id, title, unnest(regexp_split_to_array(
               lower(concat(title, ' ', description)), '[^\pL\pN]'
           )) AS term
    FROM films
)
WHERE term IN ('harbor', 'émigré', 'carousel')
GROUP BY ALL
