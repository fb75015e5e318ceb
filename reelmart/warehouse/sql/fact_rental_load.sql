SELECT rental_key, date_key, film_key, customer_key, store_key, rental_id, inventory_id,
       rental_duration, amount, late_fee, count_rental, is_returned,
       payment_id, film_id, category, customer_id, store_id
FROM {{described_facts}}
