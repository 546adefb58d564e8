SELECT customer_id, txn_count_30d FROM (@customer_features) f
