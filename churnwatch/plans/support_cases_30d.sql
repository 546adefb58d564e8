SELECT customer_id, support_cases_30d FROM (@customer_features) f
