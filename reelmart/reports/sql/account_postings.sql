-- A row for each rental with its fees, and a row for each payment.
SELECT customer_id, rental_date AS posted_at, rental_rate AS rent,
       if(return_date IS NULL, 0, greatest(days_kept - allowed_days, 0)) AS overdue, 0 AS paid
FROM {{film_rentals}}
UNION ALL
SELECT customer_id, payment_date, 0, 0, amount FROM {{distinct_payments}}
