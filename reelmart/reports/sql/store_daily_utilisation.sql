WITH store_days AS (
    SELECT store_id, count(*) AS copies,
           unnest(generate_series(DATE '2004-01-01', DATE '2006-12-31', INTERVAL 1 DAY))::DATE
               AS full_date
    FROM stores JOIN inventory USING (store_id)
    GROUP BY store_id
), days_out AS (
    SELECT store_id, inventory_id,
           unnest(range(
               rental_date::DATE, coalesce(return_date::DATE, DATE '2007-01-01'), INTERVAL 1 DAY
           ))::DATE AS full_date
    FROM rentals JOIN inventory USING (inventory_id)
)
SELECT store_id, full_date, copies, count(DISTINCT inventory_id) AS copies_out,
       copies_out / copies AS utilisation
FROM store_days LEFT JOIN days_out USING (store_id, full_date)
GROUP BY store_id, full_date, copies
