SELECT country, category, count(*) AS nb_rentals, sum(amount)::DECIMAL(18, 2) AS total_revenue
FROM {{described_facts}}
GROUP BY ALL
