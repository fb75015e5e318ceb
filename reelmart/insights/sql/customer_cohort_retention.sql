WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(rental_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM rentals JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, rental_date::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM cohorts JOIN rentals USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
