SELECT rating, segment, count(*) AS nb_rentals, sum(amount)::DECIMAL(18, 2) AS total_revenue
FROM {{described_facts}}
WHERE year(rental_day) = 2005
GROUP BY ALL
