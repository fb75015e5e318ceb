SELECT store_id, film_id, count(DISTINCT inventory_id) AS copies,
       count(*) FILTER (rental_id IS NULL) AS idle_copies, count(DISTINCT rental_id) AS rentals,
       count(DISTINCT rental_id) / copies AS rentals_per_copy
FROM inventory
LEFT JOIN (
    SELECT * FROM rentals WHERE DATE '2007-01-15' - rental_date::DATE BETWEEN 1 AND 90
) USING (inventory_id)
GROUP BY store_id, film_id
