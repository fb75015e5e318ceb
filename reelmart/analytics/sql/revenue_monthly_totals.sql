SELECT month, month_name, sum(total_revenue)::DECIMAL(18, 2) AS total
FROM {{revenue_monthly}}
GROUP BY ALL
