-- Each rental whose copy and film exist, with the film's terms and the days it was kept.
SELECT r.rental_id, r.inventory_id, r.customer_id, r.rental_date, r.return_date,
       i.store_id, i.film_id, f.rental_duration AS allowed_days, f.rental_rate, f.replacement_cost,
       date_diff('day', r.rental_date::DATE, coalesce(r.return_date::DATE, DATE '2007-01-15'))
           AS days_kept
FROM {{distinct_rentals}} r
JOIN inventory i USING (inventory_id)
JOIN films f USING (film_id)
