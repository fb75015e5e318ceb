WITH RECURSIVE links(child, child_id, table_name, row_id) AS MATERIALIZED (
    SELECT 'stores', store_id, unnest(['staff', 'addresses']), unnest([manager_staff_id, address_id])
    FROM stores
    UNION SELECT 'staff', staff_id, unnest(['addresses', 'stores']), unnest([address_id, store_id])
    FROM staff
    UNION SELECT 'customers', customer_id, unnest(['addresses', 'stores']),
                 unnest([address_id, store_id])
    FROM customers
    UNION SELECT 'credit of ' || film_id, actor_id, unnest(['actors', 'films']),
                 unnest([actor_id, film_id])
    FROM film_actors
    UNION SELECT 'inventory', inventory_id, unnest(['films', 'stores']), unnest([film_id, store_id])
    FROM inventory
    UNION SELECT 'rentals', rental_id, unnest(['inventory', 'customers', 'staff']),
                 unnest([inventory_id, customer_id, staff_id])
    FROM rentals
    UNION SELECT 'payments', payment_id, unnest(['customers', 'staff']),
                 unnest([customer_id, staff_id])
    FROM payments
), closing(table_name, row_id) AS (
    SELECT 'stores', store_id
    FROM stores LEFT JOIN inventory USING (store_id)
    GROUP BY store_id
    QUALIFY count(inventory_id) < avg(count(inventory_id)) OVER ()
), belonging(table_name, row_id) AS (
    SELECT child, child_id FROM links JOIN closing USING (table_name, row_id)
), requested AS MATERIALIZED (
    SELECT * FROM closing
    UNION SELECT * FROM belonging
    UNION SELECT child, child_id FROM links JOIN belonging USING (table_name, row_id)
        WHERE child IN ('rentals', 'payments')
    UNION SELECT 'rentals', rental_id FROM rentals WHERE return_date < DATE '2005-01-01'
    UNION SELECT 'customers', customer_id FROM customers WHERE NOT active
    UNION SELECT 'addresses', address_id FROM addresses
    UNION SELECT 'films', film_id FROM films
    UNION SELECT 'actors', actor_id FROM actors
), lasting_links AS MATERIALIZED (
    SELECT * FROM links ANTI JOIN requested r ON r.table_name = child AND r.row_id = child_id
), present(wave, table_name, row_id) AS (
    -- The requested rows at the start of each wave, for as long as they get fewer.
    SELECT 1, * FROM requested
    UNION ALL
    SELECT (SELECT max(wave) + 1 FROM present), * FROM (
        SELECT table_name, row_id FROM present
        INTERSECT (
            SELECT table_name, row_id FROM lasting_links
            UNION
            SELECT links.table_name, links.row_id
            FROM links JOIN present p ON p.table_name = child AND p.row_id = child_id
        )
    )
    QUALIFY count(*) OVER () < (SELECT count(*) FROM present)
), blocked AS (
    SELECT table_name, row_id, count(*) AS blockers
    FROM (
        SELECT * FROM lasting_links
        UNION ALL
        SELECT links.* FROM links JOIN present p ON p.table_name = child AND p.row_id = child_id
        WHERE wave = (SELECT max(wave) FROM present)
    )
    GROUP BY ALL
), decided AS MATERIALIZED (
    SELECT table_name, row_id, if(blockers IS NULL, 'deleted', 'refused') AS outcome,
           if(blockers IS NULL, max(wave), NULL) AS wave, coalesce(blockers, 0) AS blockers
    FROM present LEFT JOIN blocked USING (table_name, row_id)
    GROUP BY table_name, row_id, blocked.blockers
)
SELECT * FROM decided
UNION
SELECT 'payments', payment_id, 'unlinked', NULL, 0
FROM payments
WHERE rental_id IN (SELECT row_id FROM decided WHERE table_name = 'rentals')
  AND payment_id NOT IN (SELECT row_id FROM decided WHERE table_name = 'payments')
