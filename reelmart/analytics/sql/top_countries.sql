SELECT row_number() OVER (ORDER BY nb_rentals DESC, country) AS pos, country,
       nb_rentals AS total_rentals
FROM {{revenue_by_country}}
QUALIFY pos <= 20
