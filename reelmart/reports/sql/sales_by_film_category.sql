SELECT category, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM {{copy_payments}} JOIN {{film_categories}} USING (film_id)
GROUP BY ALL
