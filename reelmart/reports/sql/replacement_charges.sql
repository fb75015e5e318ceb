SELECT rental_id, customer_id, store_id, film_id, return_date IS NOT NULL AS is_returned,
       days_kept - allowed_days AS overdue_days, replacement_cost::DECIMAL(12, 2) AS charge
FROM {{film_rentals}}
WHERE overdue_days > 2 * allowed_days
