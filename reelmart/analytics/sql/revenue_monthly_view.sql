SELECT 2005 AS year, month, month_name, category, sum(amount)::DECIMAL(18, 2) AS total_revenue,
       sum(late_fee)::DECIMAL(18, 2) AS total_late_fees, count(*) AS nb_rentals
FROM {{described_facts}} JOIN {{month_names}} ON month = month(rental_day)
WHERE year(rental_day) = 2005
GROUP BY month, month_name, category
