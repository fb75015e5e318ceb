SELECT table_name, rule, delivered - keys AS violations, different - keys AS conflicts
FROM {{key_counts}}
