SELECT film_id AS fid, title, description, category, rental_rate AS price,
       length_minutes AS length, rating, names AS actors
FROM films
JOIN {{film_categories}} USING (film_id)
JOIN (
    SELECT film_id, array_to_string(list_sort(list(first_name || ' ' || last_name)), ', ') AS names
    FROM film_actors JOIN actors USING (actor_id)
    GROUP BY ALL
) USING (film_id)
