SELECT DISTINCT store_id, store_city, manager_name FROM {{top_late_fees}}
