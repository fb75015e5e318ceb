SELECT table_name, rule, count(*) FILTER (invalid[rule]) AS violations
FROM (
    SELECT table_name, unnest(rules) AS rule FROM (VALUES
        ('films', [
            'title', 'rating', 'special_features', 'release_year', 'rental_duration',
            'length_minutes'
        ]),
        ('film_changes', ['title']), ('customers', ['first_name', 'last_name', 'email']),
        ('staff', ['first_name', 'last_name', 'email', 'username']),
        ('actors', ['first_name', 'last_name']),
        ('addresses', ['address', 'address2', 'district', 'postal_code', 'phone'])
    ) declared(table_name, rules)
)
LEFT JOIN {{screened_rows}} USING (table_name)
GROUP BY table_name, rule
