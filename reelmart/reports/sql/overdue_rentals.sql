SELECT rental_id, r.store_id, customer_id, first_name || ' ' || last_name AS name, phone, title,
       days_kept - allowed_days AS overdue_days, overdue_days::DECIMAL(12, 2) AS late_fee
FROM {{film_rentals}} r
JOIN films USING (film_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN addresses USING (address_id)
WHERE return_date IS NULL AND overdue_days > 0
