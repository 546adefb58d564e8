SELECT customer_id, total_spend_30d FROM (@customer_features) f
