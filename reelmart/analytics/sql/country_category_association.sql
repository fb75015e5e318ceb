WITH grid AS (
    SELECT country, category, rentals AS observed,
           row_total::DOUBLE * column_total / sum(rentals) OVER () AS expected
    FROM {{country_grid}}
)
SELECT *, observed / expected AS lift,
       (SELECT sqrt(sum((observed - expected) ^ 2 / expected) / sum(observed)
                    / nullif(least(count(DISTINCT country), count(DISTINCT category)) - 1, 0))
        FROM grid) AS cramers_v
FROM grid
