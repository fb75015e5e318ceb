-- The basket is rounded in whole cents, so that no binary fraction can tip an exact half.
SELECT row_number() OVER (ORDER BY total_revenue DESC, country) AS pos, *,
       (sign(total_revenue) * ((abs(total_revenue * 200)::BIGINT + nb_rentals) // (2 * nb_rentals))
           * 0.01)::DECIMAL(12, 2) AS avg_basket,
       pos <= 20 AS in_chart
FROM {{revenue_by_country}}
