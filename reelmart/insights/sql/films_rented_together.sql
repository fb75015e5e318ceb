WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS visits
    FROM (
        SELECT DISTINCT concat_ws('/', customer_id, store_id, rental_date::DATE) AS visit, film_id
        FROM {{film_rentals}}
    )
)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS visits_together,
       a.visits AS visits_a, b.visits AS visits_b,
       count(*) * (SELECT count(DISTINCT visit) FROM held) / (a.visits * b.visits) AS lift
FROM held a JOIN held b ON a.visit = b.visit AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.visits, b.visits
HAVING count(*) >= 3
