SELECT film_id, category, entry.title, count(payment_id) AS times_rented,
       max(rental_day) AS last_rental_date, if(times_rented = 0, 'Jamais loué', 'Loué') AS status
FROM {{dim_film_load}} entry
LEFT JOIN (
    SELECT * FROM {{described_facts}}
    QUALIFY rental_day >= max(rental_day) OVER () - INTERVAL 3 MONTH
) USING (film_id, category)
GROUP BY film_id, category, entry.title
