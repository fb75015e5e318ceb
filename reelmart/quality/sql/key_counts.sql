-- For each key, its table's rows, its table's distinct rows, and its distinct values.
SELECT 'addresses' AS table_name, 'address_id' AS rule, count(*) AS delivered,
    count(DISTINCT t) AS different, count(DISTINCT address_id) AS keys FROM addresses t
UNION ALL SELECT 'stores', 'store_id',
    count(*), count(DISTINCT t), count(DISTINCT store_id) FROM stores t
UNION ALL SELECT 'stores', 'manager_staff_id',
    count(*), count(DISTINCT t), count(DISTINCT manager_staff_id) FROM stores t
UNION ALL SELECT 'staff', 'staff_id',
    count(*), count(DISTINCT t), count(DISTINCT staff_id) FROM staff t
UNION ALL SELECT 'customers', 'customer_id',
    count(*), count(DISTINCT t), count(DISTINCT customer_id) FROM customers t
UNION ALL SELECT 'customer_history', 'history_id',
    count(*), count(DISTINCT t), count(DISTINCT history_id) FROM customer_history t
UNION ALL SELECT 'films', 'film_id',
    count(*), count(DISTINCT t), count(DISTINCT film_id) FROM films t
UNION ALL SELECT 'film_changes', 'seq',
    count(*), count(DISTINCT t), count(DISTINCT seq) FROM film_changes t
UNION ALL SELECT 'actors', 'actor_id',
    count(*), count(DISTINCT t), count(DISTINCT actor_id) FROM actors t
UNION ALL SELECT 'film_actors', 'actor_id,film_id',
    count(*), count(DISTINCT t), count(DISTINCT (actor_id, film_id)) FROM film_actors t
UNION ALL SELECT 'inventory', 'inventory_id',
    count(*), count(DISTINCT t), count(DISTINCT inventory_id) FROM inventory t
UNION ALL SELECT 'rentals', 'rental_id',
    count(*), count(DISTINCT t), count(DISTINCT rental_id) FROM rentals t
UNION ALL SELECT 'rentals', 'rental_date,inventory_id,customer_id',
    count(*), count(DISTINCT t), count(DISTINCT (rental_date, inventory_id, customer_id))
    FROM rentals t
UNION ALL SELECT 'payments', 'payment_id',
    count(*), count(DISTINCT t), count(DISTINCT payment_id) FROM payments t
