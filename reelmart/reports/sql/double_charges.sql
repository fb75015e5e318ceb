SELECT rental_id, count(*) FILTER (surplus) AS surplus_payments,
       sum(if(surplus, amount, 0))::DECIMAL(18, 2) AS overcharged,
       sum(greatest(-amount, 0))::DECIMAL(18, 2) AS refunded,
       greatest(overcharged - refunded, 0)::DECIMAL(18, 2) AS owed
FROM (
    SELECT *, amount > 0
              AND row_number() OVER (PARTITION BY rental_id, amount, payment_date::DATE) > 1
              AS surplus
    FROM {{distinct_payments}}
    WHERE rental_id IS NOT NULL
)
GROUP BY rental_id
HAVING surplus_payments > 0
