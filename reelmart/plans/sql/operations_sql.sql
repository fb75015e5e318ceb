SELECT store_id, country, count(*) AS copies_held
FROM inventory
JOIN {{inventory_held_by_customer}} USING (inventory_id)
JOIN {{customer_list}} ON id = customer_id
WHERE notes = 'active'
GROUP BY ALL
