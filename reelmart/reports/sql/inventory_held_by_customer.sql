SELECT inventory_id, if(count(DISTINCT rental_id) = 1, min(customer_id), NULL) AS customer_id,
       count(DISTINCT rental_id) AS open_rentals
FROM inventory LEFT JOIN (SELECT * FROM rentals WHERE return_date IS NULL) USING (inventory_id)
GROUP BY inventory_id
