WITH accounts AS (
    SELECT customer_id, sum(rent + overdue - paid) AS owed, sum(paid) AS paid
    FROM {{account_postings}} WHERE posted_at <= '2007-01-15' GROUP BY ALL
), charges AS (
    SELECT *, rental_rate + if(return_date IS NULL, 0, greatest(days_kept - allowed_days, 0)) AS charge
    FROM {{film_rentals}} WHERE rental_date <= '2007-01-15'
), parts AS (
    SELECT customer_id, rental_date::DATE AS day, DATE '2007-01-15' - rental_date::DATE AS age,
           greatest(least(sum(charge) OVER so_far - paid, charge), 0) AS unpaid
    FROM charges JOIN accounts USING (customer_id)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
)
SELECT customer_id, coalesce(any_value(owed), 0)::DECIMAL(18, 2) AS balance,
       coalesce(sum(unpaid) FILTER (age <= 30), 0)::DECIMAL(18, 2) AS due_0_30,
       coalesce(sum(unpaid) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(18, 2) AS due_31_60,
       coalesce(sum(unpaid) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(18, 2) AS due_61_90,
       coalesce(sum(unpaid) FILTER (age > 90), 0)::DECIMAL(18, 2) AS due_over_90,
       (balance - coalesce(sum(unpaid), 0))::DECIMAL(18, 2) AS unallocated,
       min(day) FILTER (unpaid > 0) AS oldest_unpaid_date
FROM customers LEFT JOIN accounts USING (customer_id) LEFT JOIN parts USING (customer_id)
GROUP BY customer_id
