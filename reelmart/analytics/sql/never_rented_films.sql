SELECT row_number() OVER (ORDER BY film_id, category) AS pos, film_id, category, title, times_rented
FROM {{film_occupancy}}
WHERE times_rented = 0
QUALIFY pos <= 20
