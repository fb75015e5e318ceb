SELECT country, first(category ORDER BY nb_rentals DESC, category) AS top_category,
       max(nb_rentals) AS top_rentals, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue
FROM {{country_category}}
GROUP BY ALL
ORDER BY country
LIMIT 15
