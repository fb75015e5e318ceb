SELECT category, month, month_label, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue
FROM {{revenue_grid}}
