SELECT listed.* EXCLUDE (actors), names AS actors
FROM {{film_list}} listed
JOIN (
    SELECT film_id AS fid, array_to_string(list_sort(list(
               upper(first_name[1]) || lower(first_name[2:]) || ' '
               || upper(last_name[1]) || lower(last_name[2:])
           )), ', ') AS names
    FROM film_actors JOIN actors USING (actor_id)
    GROUP BY ALL
) USING (fid)
