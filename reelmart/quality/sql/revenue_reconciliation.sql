SELECT date_trunc('month', payment_date)::DATE AS month_start,
       CASE
           WHEN p.rental_id IS NULL THEN 'no_rental'
           WHEN r.rental_id IS NULL THEN 'unknown_rental'
           WHEN i.inventory_id IS NULL THEN 'unknown_copy'
           WHEN film_id NOT IN (SELECT film_id FROM films) THEN 'unknown_film'
           WHEN film_id NOT IN (SELECT film_id FROM {{film_categories}}) THEN 'no_category'
           WHEN r.customer_id NOT IN (SELECT id FROM {{customer_list}}) THEN 'no_customer'
           WHEN store_id NOT IN (SELECT store_id FROM {{dim_store_load}}) THEN 'no_store'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS nb_payments, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM {{distinct_payments}} p
LEFT JOIN {{distinct_rentals}} r ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
