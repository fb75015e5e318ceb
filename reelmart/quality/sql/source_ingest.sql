SELECT table_name, coalesce(sum(times_sent), 0)::BIGINT AS rows_read,
       rows_read - count(times_sent) AS repeats,
       count(*) FILTER (list_contains(map_values(orphaned) || map_values(invalid), true))
           AS quarantined,
       count(times_sent) - quarantined AS loaded
FROM unnest([
    'addresses', 'stores', 'staff', 'customers', 'films',
    'actors', 'film_actors', 'inventory', 'rentals', 'payments'
]) ingested(table_name)
LEFT JOIN {{screened_rows}} USING (table_name)
GROUP BY table_name
