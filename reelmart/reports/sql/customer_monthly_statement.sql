SELECT *, (sum(charges - payments) OVER (PARTITION BY customer_id ORDER BY month_start))
              ::DECIMAL(18, 2) AS closing_balance
FROM (
    SELECT customer_id, date_trunc('month', posted_at)::DATE AS month_start,
           sum(rent + overdue)::DECIMAL(18, 2) AS charges, sum(paid)::DECIMAL(18, 2) AS payments
    FROM {{account_postings}} JOIN customers USING (customer_id)
    GROUP BY ALL
)
