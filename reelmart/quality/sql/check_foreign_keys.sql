SELECT table_name, rule, count(*) FILTER (orphaned[rule]) AS violations
FROM (
    SELECT table_name, unnest(rules) AS rule FROM (VALUES
        ('stores', ['manager_staff_id', 'address_id']), ('staff', ['address_id', 'store_id']),
        ('customers', ['address_id', 'store_id']), ('film_actors', ['actor_id', 'film_id']),
        ('inventory', ['film_id', 'store_id']),
        ('rentals', ['inventory_id', 'customer_id', 'staff_id']),
        ('payments', ['customer_id', 'staff_id', 'rental_id'])
    ) declared(table_name, rules)
)
LEFT JOIN {{screened_rows}} USING (table_name)
GROUP BY table_name, rule
