SELECT inventory_id,
       inventory_id NOT IN (SELECT inventory_id FROM rentals WHERE return_date IS NULL) AS in_stock
FROM inventory
