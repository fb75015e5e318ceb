SELECT later.rental_id, later.inventory_id, later.rental_date,
       earlier.rental_id AS blocking_rental_id, earlier.return_date AS blocking_return_date
FROM {{distinct_rentals}} later JOIN {{distinct_rentals}} earlier USING (inventory_id)
WHERE (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
  AND coalesce(earlier.return_date > later.rental_date, true)
QUALIFY row_number() OVER (
    PARTITION BY later.rental_id ORDER BY earlier.return_date DESC NULLS FIRST, earlier.rental_id
) = 1
