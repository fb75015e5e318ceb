WITH figures(endpoint, figure) AS (
    SELECT 'kpis', total_revenue FROM {{kpis}}
    UNION ALL SELECT 'revenue-monthly', total FROM {{revenue_monthly_totals}}
    UNION ALL SELECT 'top-late-fees', total_late_fees FROM {{top_late_fees}}
    UNION ALL SELECT 'country-category', total_revenue FROM {{country_category}}
    UNION ALL SELECT 'occupancy', never_rented FROM {{occupancy_summary}}
    UNION ALL SELECT 'revenue-by-country', total_revenue FROM {{revenue_by_country}}
)
SELECT name AS endpoint, count(figures.endpoint) AS records,
       coalesce(sum(figure), 0)::DECIMAL(18, 2) AS control_total
FROM (VALUES
    ('kpis'), ('revenue-monthly'), ('top-late-fees'),
    ('country-category'), ('occupancy'), ('revenue-by-country')
) endpoints(name)
LEFT JOIN figures ON figures.endpoint = name
GROUP BY name
