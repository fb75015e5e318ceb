-- Each payment whose rental and copy exist, with the copy's film and store.
SELECT payment_date, amount, film_id, store_id
FROM {{distinct_payments}}
JOIN {{distinct_rentals}} USING (rental_id)
JOIN inventory USING (inventory_id)
