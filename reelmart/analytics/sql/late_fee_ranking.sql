SELECT *, rank() OVER (PARTITION BY store_id ORDER BY total_late_fees DESC) AS rnk
FROM (
    SELECT store_id, store_city, manager_name, film_id, title, category,
           sum(late_fee)::DECIMAL(18, 2) AS total_late_fees, count(*) AS nb_rentals
    FROM {{described_facts}}
    GROUP BY ALL
)
