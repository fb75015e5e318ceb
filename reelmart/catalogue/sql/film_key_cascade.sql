-- Each original id is followed one change at a time.
WITH RECURSIVE referring AS (
    SELECT 'inventory' AS table_name, inventory_id AS row_id, film_id AS original FROM inventory
    UNION ALL
    SELECT 'film_actors', actor_id, film_id FROM film_actors
), changes AS (
    SELECT DISTINCT seq, if(op = 'delete', film_id, old_film_id) AS from_id, film_id AS to_id
    FROM film_changes
    WHERE op = 'delete' OR op IN ('insert', 'update') AND old_film_id <> film_id
), walks(original, film_id, seen, renumberings, refused_deletes) AS (
    SELECT DISTINCT original, original, NULL::BIGINT, 0::BIGINT, 0::BIGINT FROM referring
    UNION ALL
    SELECT original, to_id, seq, renumberings + (to_id <> from_id)::INT,
           refused_deletes + (to_id = from_id)::INT
    FROM walks JOIN changes ON from_id = film_id
    WHERE seen IS NULL OR seq > seen
    QUALIFY seq = min(seq) OVER (PARTITION BY original)
)
SELECT table_name, row_id, original AS original_film_id, film_id, renumberings, refused_deletes
FROM referring JOIN (
    SELECT DISTINCT ON (original) * FROM walks ORDER BY seen DESC NULLS LAST
) USING (original)
