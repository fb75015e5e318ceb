SELECT store_id, city || ',' || country AS store, manager_name AS manager,
       sum(amount)::DECIMAL(18, 2) AS total_sales
FROM {{copy_payments}} JOIN {{dim_store_load}} USING (store_id)
GROUP BY ALL
