WITH submitted AS (
    SELECT DISTINCT seq, film_id, title,
           CASE WHEN json_valid(coalesce(other_fields, '{}')) THEN coalesce(other_fields, '{}') END
               AS j
    FROM film_changes
    WHERE op IN ('insert', 'update')
), typed AS (
    SELECT *, try_cast(j ->> 'release_year' AS DECIMAL(9, 0))::INT AS released,
           try_cast(if(json_exists(j, 'rental_duration'), j ->> 'rental_duration', '3')
                    AS DECIMAL(9, 0))::INT AS days,
           try_cast(if(json_exists(j, 'rental_rate'), j ->> 'rental_rate', '4.99')
                    AS DECIMAL(4, 2)) AS rate,
           try_cast(if(json_exists(j, 'replacement_cost'), j ->> 'replacement_cost', '19.99')
                    AS DECIMAL(5, 2)) AS cost,
           if(json_exists(j, 'rating'), j ->> 'rating', 'G') AS rated,
           if((j ->> 'special_features') = '', [],
              list_sort(list_distinct(string_split(j ->> 'special_features', ',')))) AS features
    FROM submitted
), checked AS (
    SELECT *, CASE
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'json'
        WHEN title IS NULL THEN 'title'
        WHEN (j ->> 'release_year') IS NOT NULL AND (released BETWEEN 1901 AND 2155) IS NOT true
            THEN 'release_year'
        WHEN (days BETWEEN 0 AND 255) IS NOT true THEN 'rental_duration'
        WHEN rate IS NULL THEN 'rental_rate'
        WHEN cost IS NULL THEN 'replacement_cost'
        WHEN rated NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN 'rating'
        WHEN NOT list_has_all(
            ['Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'], features
        ) THEN 'special_features'
    END AS reject_reason
    FROM typed
)
SELECT seq, checked.film_id, ok.released AS release_year, ok.days AS rental_duration,
       ok.rate AS rental_rate, ok.cost AS replacement_cost, ok.rated AS rating,
       ok.features AS special_features, checked.reject_reason
FROM checked LEFT JOIN (SELECT * FROM checked WHERE reject_reason IS NULL) ok USING (seq)
