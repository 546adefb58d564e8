SELECT customer_id, error_count_30d FROM (@customer_features) f
