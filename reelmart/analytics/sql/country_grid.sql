-- Every country with facts by every category with facts, with the totals of rows and columns.
WITH cells AS {{country_category}}
SELECT country, category, coalesce(nb_rentals, 0) AS rentals,
       (sum(nb_rentals) OVER (PARTITION BY country))::BIGINT AS row_total,
       (sum(nb_rentals) OVER (PARTITION BY category))::BIGINT AS column_total
FROM (
    SELECT country, unnest((SELECT list(DISTINCT category) FROM cells)) AS category
    FROM (SELECT DISTINCT country FROM cells)
)
LEFT JOIN cells USING (country, category)
