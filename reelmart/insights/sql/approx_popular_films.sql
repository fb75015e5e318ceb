SELECT year(rental_date)::INT AS year, film_id, count(*) AS approx_rentals,
       (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_rentals
FROM {{distinct_rentals}} JOIN inventory USING (inventory_id)
GROUP BY year, film_id
QUALIFY approx_rentals * 200 >= year_rentals
