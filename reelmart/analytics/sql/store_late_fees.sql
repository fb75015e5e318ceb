SELECT * EXCLUDE (rnk),
       row_number() OVER (PARTITION BY store_id ORDER BY rnk, title, film_id) AS pos,
       if(length(title) > 18, left(title, 18) || '…', title) AS label,
       store_id = min(store_id) OVER () AS is_default_store
FROM {{top_late_fees}}
