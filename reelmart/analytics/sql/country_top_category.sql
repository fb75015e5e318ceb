SELECT country, first(category ORDER BY nb_rentals DESC, category) AS top_category,
       max(nb_rentals) AS top_rentals,
       list({'category': category, 'nb_rentals': nb_rentals, 'total_revenue': total_revenue}
            ORDER BY nb_rentals DESC, category) AS all_categories
FROM {{country_category}}
GROUP BY ALL
