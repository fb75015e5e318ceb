SELECT count(*) AS total, count(*) FILTER (times_rented = 0) AS never_rented,
       total - never_rented AS rented_count,
       (coalesce((2000 * never_rented + total) // nullif(2 * total, 0), 0) * 0.1)::DECIMAL(4, 1)
           AS pct_never,
       (100 - pct_never)::DECIMAL(4, 1) AS pct_rented
FROM {{film_occupancy}}
