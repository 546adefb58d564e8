SELECT customer_id, wire_out_30d FROM (@customer_features) f
