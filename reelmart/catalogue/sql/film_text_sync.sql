SELECT film_id, title, description
FROM (
    SELECT film_id, title, description, NULL AS seq, true AS present FROM films
    UNION ALL
    SELECT film_id, title, description, seq, op <> 'delete' FROM film_changes
    WHERE op IN ('insert', 'update', 'delete')
    UNION ALL
    SELECT old_film_id, NULL, NULL, seq, false FROM film_changes
    WHERE op IN ('insert', 'update') AND old_film_id <> film_id
)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY seq DESC NULLS LAST) = 1 AND present
