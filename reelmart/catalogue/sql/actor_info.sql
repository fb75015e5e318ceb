SELECT actor_id, first_name, last_name,
       string_agg(category || ': ' || titles, '; ' ORDER BY category) AS film_info
FROM actors
LEFT JOIN (
    SELECT actor_id, category, string_agg(title, ', ' ORDER BY title) AS titles
    FROM film_actors JOIN films USING (film_id) JOIN {{film_categories}} USING (film_id)
    GROUP BY ALL
) USING (actor_id)
GROUP BY ALL
