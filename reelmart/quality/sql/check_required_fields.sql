-- Each table's distinct rows as JSON objects of their required columns, after one row of nulls that
-- is not counted and only names the columns.
WITH calendar AS (
    SELECT range AS date_key, range AS full_date, 1 AS day, 1 AS month, 1 AS month_name, 1 AS quarter,
           1 AS year, 1 AS day_of_week, 1 AS day_name, 1 AS is_weekend, 1 AS is_holiday
    FROM range(DATE '2004-01-01', DATE '2007-01-01', INTERVAL 1 DAY)
), records(table_name, record) AS (
    SELECT 'addresses', to_json(r) FROM (
        SELECT * EXCLUDE (address2, postal_code), true AS counted
        FROM (SELECT DISTINCT * FROM addresses) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'stores', to_json(r) FROM (
        SELECT *, true AS counted
        FROM (SELECT DISTINCT * FROM stores) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'staff', to_json(r) FROM (
        SELECT * EXCLUDE (picture, email, password_hash), true AS counted
        FROM (SELECT DISTINCT * FROM staff) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'customers', to_json(r) FROM (
        SELECT * EXCLUDE (email, last_update), true AS counted
        FROM (SELECT DISTINCT * FROM customers) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'films', to_json(r) FROM (
        SELECT * EXCLUDE (
            description, release_year, original_language_name, length_minutes, rating,
            special_features, categories
        ), true AS counted
        FROM (SELECT DISTINCT * FROM films) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'actors', to_json(r) FROM (
        SELECT *, true AS counted
        FROM (SELECT DISTINCT * FROM actors) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'film_actors', to_json(r) FROM (
        SELECT *, true AS counted
        FROM (SELECT DISTINCT * FROM film_actors) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'inventory', to_json(r) FROM (
        SELECT *, true AS counted
        FROM (SELECT DISTINCT * FROM inventory) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'rentals', to_json(r) FROM (
        SELECT * EXCLUDE (return_date), true AS counted
        FROM (SELECT DISTINCT * FROM rentals) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'payments', to_json(r) FROM (
        SELECT * EXCLUDE (rental_id, last_update), true AS counted
        FROM (SELECT DISTINCT * FROM payments) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'dim_date', to_json(r) FROM (
        SELECT *, true AS counted
        FROM calendar UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'dim_film', to_json(r) FROM (
        SELECT * EXCLUDE (release_year), true AS counted
        FROM {{dim_film_load}} UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'dim_store', to_json(r) FROM (
        SELECT * EXCLUDE (district), true AS counted
        FROM {{dim_store_load}} UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'dim_customer', to_json(r) FROM (
        SELECT * EXCLUDE (email, rental_count), true AS counted
        FROM (
            SELECT *, 1 AS customer_key, 1 AS is_current, 1 AS date_from FROM {{customer_segments}}
        ) UNION ALL BY NAME SELECT false AS counted
    ) r
    UNION ALL
    SELECT 'fact_rental', to_json(r) FROM (
        SELECT * EXCLUDE (payment_id, film_id, category, customer_id, store_id), true AS counted
        FROM {{fact_rental_load}} UNION ALL BY NAME SELECT false AS counted
    ) r
), members AS (
    SELECT table_name, record, (record ->> 'counted')::BOOLEAN AS counted,
           unnest(json_keys(record)) AS rule
    FROM records
)
SELECT table_name, rule, count(*) FILTER (counted) AS checked,
       count(*) FILTER (counted AND (record ->> rule) IS NULL) AS violations,
       count(*) FILTER (trim(record ->> rule, ' ') = '') AS blanks
FROM members
WHERE rule <> 'counted'
GROUP BY ALL
