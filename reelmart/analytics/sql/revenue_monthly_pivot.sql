SELECT month, month_name,
       list({'category': category, 'revenue': revenue} ORDER BY category) AS revenues,
       sum(revenue)::DECIMAL(18, 2) AS total
FROM {{revenue_grid}}
GROUP BY ALL
