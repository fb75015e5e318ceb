SELECT row_number() OVER (ORDER BY film_id, category) AS film_key, film_id, title, category,
       rating, release_year, language_name AS language, rental_duration
FROM films JOIN {{film_categories}} USING (film_id)
