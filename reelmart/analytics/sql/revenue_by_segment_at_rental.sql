SELECT date_trunc('month', rental_day)::DATE AS month_start, version.segment,
       sum(amount)::DECIMAL(18, 2) AS total_revenue, count(*) AS nb_rentals
FROM {{described_facts}} fact
ASOF LEFT JOIN {{dim_customer_backfill}} version
    ON version.customer_id = fact.customer_id AND rental_day >= date_from
GROUP BY ALL
