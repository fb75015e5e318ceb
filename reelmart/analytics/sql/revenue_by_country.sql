SELECT country, sum(amount)::DECIMAL(18, 2) AS total_revenue, count(*) AS nb_rentals,
       count(DISTINCT customer_id) AS nb_customers
FROM {{described_facts}}
GROUP BY ALL
