SELECT sum(amount)::DECIMAL(18, 2) AS total_revenue,
       sum(late_fee)::DECIMAL(18, 2) AS total_late_fees,
       count(*) AS total_rentals, count(DISTINCT customer_id) AS total_customers,
       (SELECT count(*) FROM {{dim_film_load}}) AS total_films,
       (SELECT count(*) FROM {{dim_store_load}}) AS total_stores
FROM {{described_facts}}
