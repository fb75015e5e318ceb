-- Every customer as a load on the first day of each month would have seen them.
WITH loads AS (
    SELECT unnest(generate_series(DATE '2004-02-01', DATE '2007-01-01', INTERVAL 1 MONTH))::DATE
        AS load_day
), accounts AS (
    SELECT customer_id, replaced_at, history_id, first_name, last_name, email, address_id,
           create_date
    FROM customer_history
    UNION ALL
    SELECT customer_id, NULL, NULL, first_name, last_name, email, address_id, create_date
    FROM customers
), seen AS (
    SELECT * FROM loads JOIN accounts ON coalesce(replaced_at, 'infinity') >= load_day
    QUALIFY row_number() OVER (
        PARTITION BY load_day, customer_id ORDER BY replaced_at NULLS LAST, history_id
    ) = 1
), counts AS (
    SELECT load_day, customer_id, count(DISTINCT rental_id) AS n
    FROM loads JOIN rentals ON rental_date < load_day
    GROUP BY ALL
)
SELECT load_day, customer_id, first_name, last_name, email, city, country,
       CASE WHEN n >= 10 THEN 'Fidèle' WHEN n >= 4 THEN 'Régulier' ELSE 'Occasionnel' END AS segment
FROM seen
JOIN addresses USING (address_id)
LEFT JOIN counts USING (load_day, customer_id)
WHERE create_date < load_day
