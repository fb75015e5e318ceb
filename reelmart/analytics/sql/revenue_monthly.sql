SELECT * EXCLUDE (year, total_late_fees) FROM {{revenue_monthly_view}}
