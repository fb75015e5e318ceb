-- Every month with facts by every category with facts; revenue is null in the gaps.
WITH cells AS {{revenue_monthly}}
SELECT month, month_name, month_label, category, total_revenue AS revenue
FROM (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM cells)) AS category
    FROM {{month_names}}
    WHERE month IN (SELECT month FROM cells)
)
LEFT JOIN cells USING (month, month_name, category)
