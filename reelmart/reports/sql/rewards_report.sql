SELECT customers.*, count_rewardees
FROM customers
JOIN (
    SELECT customer_id, count(*) OVER () AS count_rewardees
    FROM {{distinct_payments}}
    WHERE strftime(payment_date, '%Y-%m') = '2006-12'
    GROUP BY customer_id
    HAVING count(*) > 3 AND sum(amount) > 20
) USING (customer_id)
