-- Each distinct source row, with whether it breaks each of its references and value rules.
SELECT 'addresses' AS table_name, count(*) AS times_sent, MAP {} AS orphaned, MAP {
    'address': length(address) > 50, 'address2': length(address2) > 50,
    'district': length(district) > 20, 'postal_code': length(postal_code) > 10,
    'phone': length(phone) > 20
} AS invalid
FROM addresses t GROUP BY t, 3, 4
UNION ALL SELECT 'stores', count(*), MAP {
    'manager_staff_id': manager_staff_id NOT IN (SELECT staff_id FROM staff),
    'address_id': address_id NOT IN (SELECT address_id FROM addresses)
}, MAP {}
FROM stores t GROUP BY t, 3, 4
UNION ALL SELECT 'staff', count(*), MAP {
    'address_id': address_id NOT IN (SELECT address_id FROM addresses),
    'store_id': store_id NOT IN (SELECT store_id FROM stores)
}, MAP {
    'first_name': length(first_name) > 45, 'last_name': length(last_name) > 45,
    'email': length(email) > 50, 'username': length(username) > 16
}
FROM staff t GROUP BY t, 3, 4
UNION ALL SELECT 'customers', count(*), MAP {
    'address_id': address_id NOT IN (SELECT address_id FROM addresses),
    'store_id': store_id NOT IN (SELECT store_id FROM stores)
}, MAP {
    'first_name': length(first_name) > 45, 'last_name': length(last_name) > 45,
    'email': length(email) > 50
}
FROM customers t GROUP BY t, 3, 4
UNION ALL SELECT 'films', count(*), MAP {}, MAP {
    'title': length(title) > 255, 'rating': rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'),
    'special_features': special_features <> '' AND NOT list_has_all(
        ['Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'],
        string_split(special_features, ',')
    ),
    'release_year': release_year NOT BETWEEN 1901 AND 2155,
    'rental_duration': rental_duration NOT BETWEEN 0 AND 255,
    'length_minutes': length_minutes NOT BETWEEN 0 AND 65535
}
FROM films t GROUP BY t, 3, 4
UNION ALL SELECT 'film_changes', count(*), MAP {}, MAP {'title': title IS NULL AND op <> 'delete'}
FROM film_changes t GROUP BY t, 3, 4
UNION ALL SELECT 'actors', count(*), MAP {}, MAP {
    'first_name': length(first_name) > 45, 'last_name': length(last_name) > 45
}
FROM actors t GROUP BY t, 3, 4
UNION ALL SELECT 'film_actors', count(*), MAP {
    'actor_id': actor_id NOT IN (SELECT actor_id FROM actors),
    'film_id': film_id NOT IN (SELECT film_id FROM films)
}, MAP {}
FROM film_actors t GROUP BY t, 3, 4
UNION ALL SELECT 'inventory', count(*), MAP {
    'film_id': film_id NOT IN (SELECT film_id FROM films),
    'store_id': store_id NOT IN (SELECT store_id FROM stores)
}, MAP {}
FROM inventory t GROUP BY t, 3, 4
UNION ALL SELECT 'rentals', count(*), MAP {
    'inventory_id': inventory_id NOT IN (SELECT inventory_id FROM inventory),
    'customer_id': customer_id NOT IN (SELECT customer_id FROM customers),
    'staff_id': staff_id NOT IN (SELECT staff_id FROM staff)
}, MAP {}
FROM rentals t GROUP BY t, 3, 4
UNION ALL SELECT 'payments', count(*), MAP {
    'customer_id': customer_id NOT IN (SELECT customer_id FROM customers),
    'staff_id': staff_id NOT IN (SELECT staff_id FROM staff),
    'rental_id': rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals)
}, MAP {}
FROM payments t GROUP BY t, 3, 4
