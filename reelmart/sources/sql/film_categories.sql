SELECT DISTINCT film_id, category
FROM (SELECT film_id, unnest(categories) AS category FROM films)
WHERE category IS NOT NULL
