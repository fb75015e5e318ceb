WITH ordered(table_name, row_id, place) AS (
    SELECT 'stores', store_id, row_number() OVER (ORDER BY country NULLS FIRST, city, store_id)
    FROM stores LEFT JOIN addresses USING (address_id)
    UNION ALL SELECT 'staff', staff_id, row_number() OVER (ORDER BY store_id, staff_id) FROM staff
    UNION ALL
    SELECT 'customers', customer_id, row_number() OVER (ORDER BY store_id, customer_id)
    FROM customers
    UNION ALL
    SELECT 'inventory', inventory_id, row_number() OVER (ORDER BY store_id, inventory_id)
    FROM inventory
), ids AS (
    SELECT table_name, row_id AS new_id,
           row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS place
    FROM ordered
), links(table_name, row_id) AS (
    SELECT 'staff', manager_staff_id FROM stores
    UNION ALL SELECT 'stores', store_id FROM staff
    UNION ALL SELECT 'stores', store_id FROM customers
    UNION ALL SELECT 'stores', store_id FROM inventory
    UNION ALL
    SELECT unnest(['inventory', 'customers', 'staff']),
           unnest([inventory_id, customer_id, staff_id])
    FROM (SELECT DISTINCT * FROM rentals)
    UNION ALL
    SELECT unnest(['customers', 'staff']), unnest([customer_id, staff_id])
    FROM (SELECT DISTINCT * FROM payments)
)
SELECT table_name, row_id, new_id, 'renumbered' AS outcome, count(links.row_id) AS carried
FROM ordered JOIN ids USING (table_name, place) LEFT JOIN links USING (table_name, row_id)
WHERE row_id <> new_id
GROUP BY ALL
