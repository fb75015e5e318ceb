SELECT period, category, sum(amount)::DECIMAL(18, 2) AS total_revenue,
       sum(late_fee)::DECIMAL(18, 2) AS total_late_fees, count(*) AS nb_rentals,
       count(DISTINCT customer_id) AS nb_customers
FROM (
    SELECT *, unnest([
        strftime(rental_day, '%Y-%m'), strftime(rental_day, '%Y-Q') || quarter(rental_day),
        strftime(rental_day, '%Y'), 'all'
    ]) AS period
    FROM {{described_facts}}
    WHERE year(rental_day) BETWEEN 2004 AND 2006
)
GROUP BY GROUPING SETS ((period, category), (period))
