SELECT row_number() OVER (ORDER BY pct_never DESC, category) AS pos, *, pos <= 10 AS in_chart
FROM (
    SELECT category, count(*) FILTER (times_rented > 0) AS rented,
           count(*) FILTER (times_rented = 0) AS never,
           ((2000 * never + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1) AS pct_never
    FROM {{film_occupancy}}
    GROUP BY category
)
