SELECT customer_id, active_days_30d FROM (@customer_features) f
