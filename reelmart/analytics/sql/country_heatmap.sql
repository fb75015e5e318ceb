SELECT dense_rank() OVER (ORDER BY row_total DESC, country) AS pos, country, category, rentals,
       row_total, rentals / max(rentals) OVER () AS intensity
FROM {{country_grid}}
QUALIFY pos <= 20
