SELECT customer_id, coalesce(sum(rent), 0)::DECIMAL(18, 2) AS rent_fees,
       coalesce(sum(overdue), 0)::DECIMAL(18, 2) AS overdue_fees,
       coalesce(sum(paid), 0)::DECIMAL(18, 2) AS payments,
       coalesce(sum(rent + overdue - paid), 0)::DECIMAL(18, 2) AS balance
FROM customers
LEFT JOIN (SELECT * FROM {{account_postings}} WHERE posted_at <= '2006-01-01') USING (customer_id)
GROUP BY ALL
