SELECT payment_id, rental_id, inventory_id, rental_date, return_date, r.customer_id, store_id,
       film_id, allowed_days AS std_duration, rental_rate, amount::DECIMAL(12, 2) AS amount,
       return_date IS NOT NULL AS is_returned, days_kept::DECIMAL(12, 2) AS rental_duration,
       greatest(days_kept - allowed_days, 0)::DECIMAL(12, 2) AS late_fee, 1 AS count_rental
FROM {{distinct_payments}} JOIN {{film_rentals}} r USING (rental_id)
