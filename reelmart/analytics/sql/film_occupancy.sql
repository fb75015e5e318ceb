SELECT film_id, category, entry.title, count(payment_id) AS times_rented,
       max(rental_day) FILTER (rental_day BETWEEN '2006-09-30' AND '2006-12-31')
           AS last_rental_date,
       if(times_rented = 0, 'Jamais loué', 'Loué') AS status
FROM {{dim_film_load}} entry LEFT JOIN {{described_facts}} USING (film_id, category)
GROUP BY film_id, category, entry.title
