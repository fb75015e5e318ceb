SELECT customer_id, first_name, last_name, email, city, country,
       (SELECT count(DISTINCT rental_id) FROM rentals r WHERE r.customer_id = c.customer_id)
           AS rental_count,
       (SELECT CASE WHEN count(DISTINCT rental_id) >= 10 THEN 'Fidèle'
                    WHEN count(DISTINCT rental_id) >= 4 THEN 'Régulier'
                    ELSE 'Occasionnel' END
        FROM rentals r WHERE r.customer_id = c.customer_id) AS segment
FROM customers c JOIN addresses USING (address_id)
