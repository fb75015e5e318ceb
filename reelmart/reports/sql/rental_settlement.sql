WITH charges AS (
    SELECT rental_id,
           (rental_rate + if(return_date IS NULL, 0, greatest(days_kept - allowed_days, 0)))
               ::DECIMAL(18, 2) AS charge
    FROM (SELECT rental_id FROM rentals UNION SELECT rental_id FROM payments)
    LEFT JOIN {{film_rentals}} USING (rental_id)
    WHERE rental_id IS NOT NULL
), running AS (
    SELECT rental_id, payment_date, amount,
           sum(amount) OVER (PARTITION BY rental_id ORDER BY payment_date) AS so_far
    FROM {{distinct_payments}}
), ahead AS (
    SELECT *, min(so_far) OVER (PARTITION BY rental_id ORDER BY payment_date DESC) AS lowest
    FROM running
)
SELECT rental_id, charge, count(amount) AS nb_payments,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS paid,
       CASE WHEN charge IS NULL THEN 'unknown' WHEN nb_payments = 0 THEN 'unpaid'
            WHEN paid < charge THEN 'short' WHEN paid > charge THEN 'over' ELSE 'settled' END
           AS status,
       min(payment_date) FILTER (lowest >= charge) AS covered_at
FROM charges LEFT JOIN ahead USING (rental_id)
GROUP BY rental_id, charge
