-- The facts of a first load, each with the attributes of its film, customer and store.
SELECT row_number() OVER (ORDER BY rental_id, payment_id) AS rental_key,
       strftime(rental_date, '%Y%m%d')::INT AS date_key, rental_date::DATE AS rental_day, p.*,
       film_key, title, category, rating, customer_key, c.country, segment,
       store_key, s.city AS store_city, manager_name
FROM {{paid_rental_measures}} p
JOIN (
    SELECT * FROM {{dim_film_load}} QUALIFY category = max(category) OVER (PARTITION BY film_id)
) USING (film_id)
JOIN (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_key FROM {{customer_segments}}
) c USING (customer_id)
JOIN {{dim_store_load}} s USING (store_id)
