SELECT film_id, store_id, inventory_id, count(*) OVER (PARTITION BY film_id, store_id) AS film_count
FROM inventory JOIN {{inventory_in_stock}} USING (inventory_id)
WHERE in_stock
