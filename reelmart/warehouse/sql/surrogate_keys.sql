SELECT payment_id, rental_id, if(payment_date < DATE '2006-01-01', 1, 2) AS batch_no,
       row_number() OVER (ORDER BY batch_no, rental_id, payment_id) AS rental_key
FROM {{distinct_payments}}
WHERE rental_id IS NOT NULL
